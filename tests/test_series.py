"""How busy series are cut into blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.operators.series import block_series


def blocks_of(spark, positions: str, rows: int, limit: int) -> list[int]:
    """Rows in each block of one series, in order; a second, quiet series must stay whole."""
    busy = spark.range(rows).selectExpr("'busy' key", f"{positions} position")
    quiet = spark.range(5).selectExpr("'quiet' key", "id position")
    blocked = block_series(busy.union(quiet), ["key"], ["position"], F.col("position"), limit)
    counts = {(r["key"], r["_block"]): r["count"] for r in blocked.df.groupBy("key", "_block").count().collect()}
    assert counts.pop(("quiet", -1)) == 5
    ends = blocked.df.where("key = 'busy'").groupBy("_block").agg(F.min("position"), F.max("position")).orderBy("_block").collect()
    assert all(before[2] < after[1] for before, after in zip(ends, ends[1:]))
    return [counts["busy", r["_block"]] for r in ends]


def test_an_early_row_does_not_fill_one_block(spark):
    sizes = blocks_of(spark, "if(id = 0, 0, 1000000000000 + id)", 10_001, 1_000)
    assert sum(sizes) == 10_001 and max(sizes) <= 1_200


def test_many_small_blocks(spark):
    sizes = blocks_of(spark, "id * id", 20_000, 100)
    assert sum(sizes) == 20_000 and max(sizes) <= 150


def test_equal_positions_stay_together(spark):
    sizes = blocks_of(spark, "if(id < 3000, 7, id)", 4_000, 500)
    assert sum(sizes) == 4_000 and max(sizes) <= 3_100
