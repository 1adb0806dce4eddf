"""The checkpoint folder: a local default, and a clear error on a cluster."""

from types import SimpleNamespace

import pytest

from mirante.session import checkpoint_dir


class Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master, configured=None):
    return SimpleNamespace(sparkContext=Context(master), conf=SimpleNamespace(get=lambda key, default: configured))


def test_local_session_without_setting_gets_one_folder():
    spark = session("local[4]")
    assert checkpoint_dir(spark) == checkpoint_dir(spark) == spark.sparkContext.folder


def test_configured_folder_is_used():
    assert checkpoint_dir(session("spark://host:7077", "hdfs:///shared")) == "hdfs:///shared"


def test_cluster_without_setting_is_an_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("spark://host:7077"))
