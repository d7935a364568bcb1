from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from fleetpulse.llm.near_duplicates import group_near_duplicates


def test_documents_become_gapless_sequences(spark, sf0001, monkeypatch):
    """Every stage works on what the one before it kept, and the last one packs all that is left."""
    kept = {}
    keep = corpus_pipeline.materialize

    def remember(df, name):
        kept[name] = keep(df, name)
        return kept[name]

    monkeypatch.setattr(corpus_pipeline, "materialize", remember)
    packed = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    names = [name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES]
    counts = [documents.count(), *(kept[name].count() for name in names[:-1])]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > counts[0] / 3
    assert all(kept[name].columns == documents.columns for name in names[:-1])
    groups = group_near_duplicates(kept["quality"]).select("component_id").distinct().count()
    assert kept["near-duplicates"].count() == groups
    assert packed.select("doc_id").distinct().count() == counts[-1]
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where("tokens != end or end > 1024").isEmpty()
