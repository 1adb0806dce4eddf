"""The pipeline's stages on made-up documents: each takes out or changes what it should, and nothing else."""

import os
import random

import corpus_pipeline
from mirante.llm.bpe import TOKENIZER, decode
from pyspark.sql import functions as F


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 10))) for _ in range(n))
    clean = [prose(120) for _ in range(20)]
    item = prose(40)
    texts = clean + [clean[0], clean[1] + " end", prose(60) + " " + item, "too short", None, clean[2].upper(), prose(80) + " token = abcdef123456"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    found = {r.doc_id: r for r in result.withColumn("back", decode(F.col("token_ids"), path)).collect()}
    assert set(found) == {*range(20), 26}
    assert all(found[i].text == clean[i] == found[i].back for i in range(20))
    assert found[26].text.endswith(" [SECRET]") and found[26].n_chars == len(found[26].text)
