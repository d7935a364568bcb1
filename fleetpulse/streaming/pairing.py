"""Per-vehicle pairing on an unbounded stream, with state that outlives every micro-batch.

``lag`` is not allowed on streams, so pairing keeps one state row per vehicle in Spark's state
store (``applyInPandasWithState``, no timeout: a vehicle's series never expires). The Python step
only orders each vehicle's new rows and attaches the predecessor's fix, vectorised per group;
distance, duration and speed are computed afterwards as JVM columns, so NaN and infinite speeds
survive intact.

Two emission modes:

* ``delayed``: a row is released in the micro-batch that holds the vehicle's next row (the speed
  job: the last ride of each vehicle stays in state);
* ``on_arrival``: every row is released in its own micro-batch with its predecessor.

A record landed twice is dropped when it comes again, so that no ride is paired with itself. A topic
record counts as seen when its order key is not after the vehicle's highest one and its offset is not
above the highest one the vehicle had in that topic partition. A new record that is merely late has a
higher offset: it is an ordinary next ride, in the order in which the stream delivers it. Order keys are compared as integers computed on the JVM
(timestamps as epoch microseconds), independent of any time zone. Within a micro-batch a
vehicle's rows arrive in chunks and unordered; they are joined and sorted before the state is
touched. The micro-batch size (files or offsets per trigger) bounds the rows one group holds.

A job that handles its micro-batches as tables anyway passes its vehicles' last rows itself (``saved``). Its rows are
then paired by column functions alone, with no Python step for each vehicle.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetpulse.operators.motion import SERIES_KEY, with_segment
from fleetpulse.operators.series import one_block_series, with_neighbours

PREV_FIELDS = ("Lat", "Lon", "Time", "fix_ms")


class Replays(Enum):
    """How a row that was already processed is told from a new one."""

    BY_ORDER = "order"  # the order key rises with every new row, as ``seq`` does
    BY_OFFSET = "offset"  # topic records: late ones have an early order key but a new offset
    NONE = "none"  # the stream holds each row once; rows may come in any order


def _schemas(input_schema: T.StructType) -> tuple[T.StructType, T.StructType]:
    prev = [T.StructField(f"prev_{n}", input_schema[n].dataType) for n in PREV_FIELDS]
    ride = list(input_schema.fields) + prev + [T.StructField("has_prev", T.BooleanType())]
    state = T.StructType([*ride, T.StructField("_seen", T.StringType())])
    output = T.StructType([*ride, T.StructField("has_next", T.BooleanType())])
    return output, state


def _order_keys(stream: DataFrame, order: list[str]) -> tuple[DataFrame, list[str]]:
    """Add comparable order-key columns: timestamps become epoch microseconds."""
    keys = []
    for i, name in enumerate(order):
        key = f"_order{i}"
        value = F.col(name)
        if isinstance(stream.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
            value = F.unix_micros(value.cast("timestamp"))
        stream = stream.withColumn(key, value)
        keys.append(key)
    return stream, keys


def _pairing_function(columns: list[str], keys: list[str], delayed: bool, replays: str):
    """A self-contained function (pickled by value, so executors need not import this package).

    The state is the vehicle's last row and ``_seen``, a JSON text with its highest order key and its
    highest offset in each topic partition."""

    def step(key, chunks, state):
        import json

        import pandas as pd

        prev_names = ["Lat", "Lon", "Time", "fix_ms"]
        ride_cols = columns + ["prev_" + n for n in prev_names] + ["has_prev"]
        out_cols = ride_cols + ["has_next"]
        frames = [c for c in chunks if len(c)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values(keys, kind="mergesort")
        last, seen = None, {"order": None, "offsets": {}}
        if state.exists:
            *ride, seen_text = state.get
            last, seen = dict(zip(ride_cols, ride)), json.loads(seen_text)
        # Drop copies within this micro-batch and replays of earlier ones.
        repeated = (rows[keys] == rows[keys].shift(1)).all(axis=1)
        by_offset = replays == "offset"
        if by_offset:
            place = rows["topic"] + "/" + rows["partition"].astype(str)
        if replays != "none" and last is not None:
            after = pd.Series(False, index=rows.index)
            tied = pd.Series(True, index=rows.index)
            for k, highest in zip(keys, seen["order"]):
                after = after | (tied & (rows[k] > highest))
                tied = tied & (rows[k] == highest)
            if by_offset:
                after = after | (rows["offset"] > place.map(seen["offsets"]).fillna(-1))
            repeated = repeated | ~after
        rows = rows[~repeated]
        if rows.empty:
            return
        if by_offset:
            for name, offset in rows["offset"].groupby(place[rows.index]).max().items():
                seen["offsets"][name] = max(int(offset), seen["offsets"].get(name, -1))
        newest_key = [rows[k].tolist()[-1] for k in keys]
        seen["order"] = newest_key if seen["order"] is None else max(seen["order"], newest_key)
        rows = rows.reset_index(drop=True)
        for name in prev_names:
            shifted = rows[name].astype(object).shift(1)
            shifted.iloc[0] = last[name] if last is not None else None
            rows["prev_" + name] = shifted
        rows["has_prev"] = True
        if last is None:
            rows.loc[0, "has_prev"] = False
        current = rows[ride_cols]
        if delayed:
            released = current.iloc[:-1].copy()
            if last is not None:
                released = pd.concat([pd.DataFrame([last], columns=ride_cols), released], ignore_index=True)
            released["has_next"] = True
        else:
            released = current.copy()
            released["has_next"] = False
        newest = current.iloc[-1]
        state.update((*(None if pd.isna(v) else v for v in (newest[c] for c in ride_cols)), json.dumps(seen)))
        if len(released):
            yield released[out_cols]

    return step


def _pair_after(saved: DataFrame, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` as the continuation of each vehicle's series from its ``saved`` row, which keeps its speed."""
    both = (rows.withColumn("saved_speed", F.lit(None).cast("double")).withColumn("is_new", F.lit(True))
            .unionByName(saved.withColumnRenamed("Speed", "saved_speed").withColumn("is_new", F.lit(False))))
    # As in the Python step, a row without an order key comes after the others.
    place = [F.col("is_new"), *(c for name in order for c in (F.col(name).isNull(), F.col(name)))]
    paired = with_segment(with_neighbours(one_block_series(both, SERIES_KEY, place), list(PREV_FIELDS)))
    speed = F.when(F.col("is_new"), F.col("Speed")).otherwise(F.col("saved_speed"))
    return paired.withColumn("Speed", speed).drop("saved_speed", "is_new", "_block")


def pair_stream(stream: DataFrame, order: list[str], delayed: bool = True,
                replays: Replays = Replays.BY_ORDER, saved: DataFrame | None = None) -> DataFrame:
    """Pair each streamed row with its vehicle's previous row and add the segment columns.

    ``stream`` holds ``VehicleNumber``, the ``order`` columns, ``Lat``, ``Lon``, ``Time`` and
    ``fix_ms`` plus any payload columns (``topic``, ``partition`` and ``offset`` to find replays by
    offset). Returns the same columns plus ``prev_*``, ``has_prev``,
    ``has_next``, ``Distance``, ``Duration`` and ``Speed`` as on tables.

    With ``saved``, ``stream`` is a single micro-batch as a table, holding each row once. ``saved`` has the same columns
    and ``Speed`` for each vehicle's last row so far. All rows of both are returned; those without ``has_next`` are to be
    saved for the next micro-batch.
    """
    if saved is not None:
        return _pair_after(saved, stream, order)
    keyed, keys = _order_keys(stream, list(order))
    output, state = _schemas(keyed.schema)
    fn = _pairing_function(keyed.columns, keys, delayed, replays.value)
    paired = keyed.groupBy(*SERIES_KEY).applyInPandasWithState(
        fn, output, state, "append", GroupStateTimeout.NoTimeout)
    return with_segment(paired.drop(*keys))


def arrival_order_key() -> list[str]:
    """Order columns of records on the topics: arrival time, partition, offset, topic."""
    return ["arrival_ts", "partition", "offset", "topic"]
