"""The whole pipeline on a small table: every stage acts, and the result holds what the stages kept."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def text(seed: int, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def test_stages_follow_each_other(spark, tmp_path):
    # Invented documents; the address is made up.
    rows = [(i, f"{text(i)} write to ann{i}@example.org now", "en", f"host{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, rows[i][1] + " once more", "en", "host0", 0) for i in range(10)]
    rows += [(200 + i, "too short", "en", "host1", 0) for i in range(3)] + [(300, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = docs.toPandas()
        docs = spark.createDataFrame(kept[name], docs.schema)
    assert set(kept["quality"].doc_id) == {*range(60), *range(100, 110)}
    assert set(kept["near duplicates"].doc_id) == set(range(60))
    assert not kept["personal data"].text.str.contains("@").any() and len(kept["personal data"]) == 60
    assert set(kept["mixing"].doc_id) <= set(range(60)) and 80 <= len(kept["mixing"]) <= 100
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == kept["mixing"].doc_id.nunique()
