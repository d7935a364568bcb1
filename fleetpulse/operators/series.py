"""Ordered per-key series on tables, split so that no series has to fit in one task.

Pairing a ping with its predecessor is ``lag`` over ``Window.partitionBy(key).orderBy(order)``.
That window sends every row of a key to one task, and one vehicle (or one topic partition) can
hold a large share of all rows. So series with more than ``rows_per_block`` rows are cut into
blocks of about equally many rows by a numeric ``position`` that never decreases along the order
(``seq``, or the arrival time in microseconds):

* a first, cheap aggregation counts rows per key (partial aggregation before the shuffle) and
  finds the hot keys; there are at most ``total_rows / rows_per_block`` of them, a bound checked
  before the list is broadcast;
* the window runs per (key, block), so each task sorts at most about ``rows_per_block`` rows of a
  hot key, and all other keys keep a single block, numbered -1;
* the rows that sit at a block edge get their neighbour from a small per-block summary, which
  holds one row per block of a hot key and is joined back on (key, block), the partitioning the
  window already produced. The summary reads only hot rows: its filter ``_block >= 0`` names a
  window partition column, so the optimizer pushes it below the window.

With no hot key the plan is one exchange, one sort and one window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from fleetpulse.storage import materialize

# Rows of one key that one task sorts at most (on average, for non-unique positions).
DEFAULT_ROWS_PER_BLOCK = 2_000_000
# Hot keys a plan may split; beyond this the block size grows instead.
MAX_HOT_KEYS = 100_000
# Block edges looked through at a time when a row's block is searched for.
EDGES_PER_CHUNK = 64
# Per-block summaries small enough to broadcast; larger ones are joined by shuffle.
BROADCAST_BLOCK_LIMIT = 200_000

_BLOCK = "_block"


@dataclass
class Blocked:
    """A table with a ``_block`` column that splits hot series; see the module docstring."""

    df: DataFrame
    keys: list[str]
    order: list[Column]
    hot_blocks: int  # total blocks of hot keys; 0 when every series is one block

    @property
    def split(self) -> bool:
        return self.hot_blocks > 0

    def window(self) -> Window:
        return Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)

    def block_window(self) -> Window:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK)

    def over(self, df: DataFrame) -> "Blocked":
        """The same split applied to ``df``, a table derived from this one that kept ``_block``."""
        return Blocked(df, self.keys, self.order, self.hot_blocks)

    def hot_rows(self) -> DataFrame:
        """Rows of split keys only; the filter is pushed below any window over ``df``."""
        return self.df.filter(F.col(_BLOCK) >= 0)

    def join_block_summary(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        summary_side = F.broadcast(summary) if self.hot_blocks <= BROADCAST_BLOCK_LIMIT else summary
        return df.join(summary_side, [*self.keys, _BLOCK], "left")


def _order_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def block_series(df: DataFrame, keys: list[str], order: list[str | Column], position: Column,
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, sized_by: DataFrame | None = None) -> Blocked:
    """Assign ``_block`` to every row; only keys with more than ``rows_per_block`` rows get more
    than one block. ``position`` must be integral and non-decreasing along ``order`` within a key.

    Runs one small aggregation job to find the hot keys (it reads only the key and position
    columns); the statistics only size the blocks, so results are exact whatever they are. Where ``df``
    takes work to compute, ``sized_by`` is a table with the same keys, and about as many rows of each, that
    is counted instead.
    """
    spark = df.sparkSession
    with_pos = df.withColumn("_pos", position.cast("long"))
    counts = (with_pos if sized_by is None else sized_by).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_block = max(1, int(rows_per_block))
    while True:
        hot_rows = (counts.filter(F.col("_n") > per_block)
                    .select(*keys, "_n")
                    .limit(MAX_HOT_KEYS + 1).collect())
        if len(hot_rows) <= MAX_HOT_KEYS:
            break
        per_block *= 10
    ordered = _order_columns(order)
    if not hot_rows:
        blocked = with_pos.withColumn(_BLOCK, F.lit(-1).cast("long")).drop("_pos")
        return Blocked(blocked, list(keys), ordered, 0)

    key_fields = [df.schema[k] for k in keys]
    hot_schema = T.StructType([*key_fields, T.StructField("_blocks", T.IntegerType())])
    hot = spark.createDataFrame(
        [(*(row[k] for k in keys), math.ceil(row["_n"] / per_block)) for row in hot_rows], hot_schema)
    hot_blocks = sum(math.ceil(row["_n"] / per_block) for row in hot_rows)
    edges = _block_edges(with_pos, hot, keys, max(math.ceil(row["_n"] / per_block) for row in hot_rows))
    blocked = (with_pos.join(F.broadcast(edges), list(keys), "left")
               .withColumn(_BLOCK, F.coalesce(_block_of(F.col("_pos")), F.lit(-1).cast("long")))
               .drop("_pos", "_edges", "_chunks"))
    return Blocked(blocked, list(keys), ordered, hot_blocks)


def one_block_series(df: DataFrame, keys: list[str], order: list[str | Column]) -> Blocked:
    """Series that are bounded in some other way, such as by the size of a micro-batch, so that none is counted or split."""
    return Blocked(df.withColumn(_BLOCK, F.lit(-1).cast("long")), list(keys), _order_columns(order), 0)


def _block_edges(with_pos: DataFrame, hot: DataFrame, keys: list[str], most: int) -> DataFrame:
    """For each hot key the last position of every block but its last one (``_edges``), and the first
    edge of every chunk of them (``_chunks``). Stored, since a sketch may differ when it is computed
    again, and the window and the block summary must see the same blocks."""
    shares = [i / most for i in range(1, most)] or [0.5]
    sketch = (with_pos.join(F.broadcast(hot), list(keys)).groupBy(*keys, "_blocks")
              .agg(F.percentile_approx("_pos", shares, max(10_000, 20 * most)).alias("_all")))
    # A key with fewer blocks than the largest one takes every so many of the shares.
    own = F.when(F.col("_blocks") > 1, F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("_blocks") - 1, F.lit(1))),
        lambda i: F.element_at("_all", F.greatest(F.floor(i * most / F.col("_blocks")), F.lit(1)).cast("int"))))
    edges = sketch.select(*keys, F.array_distinct(own).alias("_edges"))
    starts = F.sequence(F.lit(0), F.floor((F.size("_edges") - 1) / EDGES_PER_CHUNK).cast("int"))
    return materialize(edges.withColumn("_chunks", F.transform(
        starts, lambda i: F.get("_edges", i * EDGES_PER_CHUNK))), "block_edges")


def _block_of(position: Column) -> Column:
    """The number of edges before ``position``; NULL for keys that aren't hot."""
    full = F.greatest(F.size(F.filter("_chunks", lambda edge: edge < position)) - 1, F.lit(0)) * EDGES_PER_CHUNK
    chunk = F.slice("_edges", full + 1, F.lit(EDGES_PER_CHUNK))
    return F.when(F.col("_edges").isNotNull(), full + F.size(F.filter(chunk, lambda edge: edge < position))).cast("long")


def without_copies(b: Blocked) -> Blocked:
    """One of the rows that are equal in the keys and the order. The sorted series holds them side by side and never in two
    blocks, so they are dropped where the series is, without a shuffle by anything else."""
    place = F.struct(*b.order)
    marked = b.df.withColumn("_copy", F.lag(place).over(b.window()).eqNullSafe(place))
    return b.over(marked.where(~F.col("_copy")).drop("_copy"))


def with_neighbours(b: Blocked, carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><c>`` for each carried column of the previous row in the series (NULL for a
    series' first row), ``has_prev`` and ``has_next``."""
    w = b.window()
    carried = F.struct(*[F.col(c) for c in carry])
    df = (b.df.withColumn("_prev", F.lag(carried).over(w))
          .withColumn("_has_next", F.lead(F.lit(True), 1, False).over(w)))
    if b.split:
        edges = (b.hot_rows().groupBy(*b.keys, _BLOCK)
                 .agg(F.max_by(carried, F.struct(*b.order)).alias("_last")))
        bw = b.block_window()
        summary = edges.select(*b.keys, _BLOCK,
                               F.lag("_last").over(bw).alias("_edge_prev"),
                               F.lead(F.lit(True), 1, False).over(bw).alias("_edge_next"))
        df = (b.join_block_summary(df, summary)
              .withColumn("_prev", F.coalesce("_prev", "_edge_prev"))
              .withColumn("_has_next", F.col("_has_next") | F.coalesce("_edge_next", F.lit(False)))
              .drop("_edge_prev", "_edge_next"))
    out_cols = [c for c in df.columns if c not in ("_prev", "_has_next", _BLOCK)]
    return df.select(*out_cols,
                     *[F.col(f"_prev.{c}").alias(f"{prefix}{c}") for c in carry],
                     F.col("_prev").isNotNull().alias("has_prev"),
                     F.col("_has_next").alias("has_next"),
                     F.col(_BLOCK))


def with_prefix_max(b: Blocked, value: str, alias: str) -> DataFrame:
    """Add ``alias`` = the largest ``value`` over all earlier rows of the series (NULL for the
    first row). Block edges take the maximum of every earlier block from the block summary."""
    w = b.window().rowsBetween(Window.unboundedPreceding, -1)
    df = b.df.withColumn(alias, F.max(value).over(w))
    if b.split:
        edges = b.hot_rows().groupBy(*b.keys, _BLOCK).agg(F.max(value).alias("_block_max"))
        bw = b.block_window().rowsBetween(Window.unboundedPreceding, -1)
        summary = edges.select(*b.keys, _BLOCK, F.max("_block_max").over(bw).alias("_max_of_earlier_blocks"))
        df = (b.join_block_summary(df, summary)
              .withColumn(alias, F.greatest(alias, "_max_of_earlier_blocks"))
              .drop("_max_of_earlier_blocks"))
    return df


def with_run_start(b: Blocked, is_start: str, start_value: str, alias: str) -> DataFrame:
    """Add ``alias`` = ``start_value`` of the latest row at or before this one whose ``is_start``
    holds (gaps-and-islands labelling of runs that may cross block edges). ``start_value`` must
    increase along the order, as ``seq`` does."""
    marked = F.when(F.col(is_start), F.col(start_value))
    w = b.window().rowsBetween(Window.unboundedPreceding, 0)
    df = b.df.withColumn(alias, F.max(marked).over(w))
    if b.split:
        edges = b.hot_rows().groupBy(*b.keys, _BLOCK).agg(F.max(marked).alias("_block_start"))
        bw = b.block_window().rowsBetween(Window.unboundedPreceding, -1)
        summary = edges.select(*b.keys, _BLOCK, F.max("_block_start").over(bw).alias("_start_of_earlier_blocks"))
        df = (b.join_block_summary(df, summary)
              .withColumn(alias, F.coalesce(alias, "_start_of_earlier_blocks"))
              .drop("_start_of_earlier_blocks"))
    return df
