"""Preparation of text corpora for training language models.

Each module holds one operator as functions over DataFrames, and a job that
applies it to a table of the lake. The rest of the library does not use them.
"""
