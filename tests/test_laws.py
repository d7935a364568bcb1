"""Laws that tie the queries together, and split series equal unsplit ones, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import motion, reports
from fleetpulse.plans import messages, pings, snapshots
from fleetpulse.sources.messages import RECORD_ID, distinct_records
from fleetpulse.sources.tables import read_table


def keyset(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_emitted_plus_held_back_equal_all_rides(spark, sf001):
    assert pings.ping_speed(spark, sf001).count() == (
        pings.delayed_emit(spark, sf001).count() + pings.latest_state(spark, sf001).count())
    assert pings.segment_metrics(spark, sf001).count() == (
        pings.ping_speed(spark, sf001).count() - pings.latest_state(spark, sf001).count())


def test_valid_rejected_and_skipped_partition_the_records(spark, sf001):
    summary = messages.message_topic_summary(spark, sf001).collect()
    for row in summary:
        assert row["skipped"] + row["rejected"] + row["valid"] == row["records"]
    assert sum(r["valid"] for r in summary) == messages.extract_rides(spark, sf001).count()
    assert sum(r["rejected"] for r in summary) == messages.message_quarantine(spark, sf001).count()


def test_arrival_rank_is_a_permutation_in_arrival_order(spark, sf001):
    ranked = messages.message_source(spark, sf001)
    assert ranked.count() == distinct_records(read_table(spark, sf001, "messages")).count()
    n = ranked.count()
    stats = ranked.agg(F.min("arrival_rank"), F.max("arrival_rank"), F.count_distinct("arrival_rank")).first()
    assert tuple(stats) == (1, n, n)
    ordered = [r["arrival_rank"] for r in ranked.orderBy("arrival_ts", "partition", "offset", "topic").collect()]
    assert ordered == list(range(1, n + 1))


def test_speed_kinds_sum_to_emitted_rides(spark, sf001):
    kinds = pings.speed_kind_counts(spark, sf001).agg(F.sum("rides")).first()[0]
    assert kinds == pings.delayed_emit(spark, sf001).count()


def test_ingest_publishes_every_kept_element_once(spark, sf001):
    published = snapshots.ingest_snapshots(spark, sf001)
    kept = snapshots.explode_snapshot(spark, sf001)
    assert keyset(published, "snapshot_id", "pos") == keyset(kept, "snapshot_id", "pos")
    decoded = published.select(F.from_json("value", "Lines string, Lon double, VehicleNumber string, Time string, Lat double, Brigade string").alias("j"), "snapshot_id", "pos")
    joined = decoded.join(kept, ["snapshot_id", "pos"])
    assert joined.filter((F.col("j.Lon") != F.col("Lon")) | (F.col("j.VehicleNumber") != F.col("VehicleNumber"))).count() == 0


def test_resumed_series_measure_the_first_new_ping_from_the_saved_one(spark, sf001):
    resumed = pings.speed_from_pings_resumed(spark, sf001)
    state = read_table(spark, sf001, "vehicle_state")
    saved_seqs = {r["seq"] for r in state.select("seq").collect()}
    emitted_saved = resumed.filter(F.col("seq").isin(list(saved_seqs)))
    # A saved row is released unchanged (same Speed) once its vehicle has a new ping.
    check = emitted_saved.join(state.select("seq", F.col("Speed").alias("saved")), "seq")
    assert check.filter(~(F.col("Speed").eqNullSafe(F.col("saved")) | (F.isnan("Speed") & F.isnan("saved")))).count() == 0
    merged = pings.latest_state_upsert(spark, sf001)
    vehicles = read_table(spark, sf001, "pings").select("VehicleNumber").union(state.select("VehicleNumber")).distinct().count()
    assert merged.count() == vehicles


@pytest.mark.parametrize("rows_per_block", [25, 300])
def test_split_vehicles_pair_exactly_like_whole_ones(spark, sf001, rows_per_block):
    pings_df = read_table(spark, sf001, "pings")
    cols = ["seq", "prev_seq", "has_prev", "has_next", "Duration"]
    whole = motion.ping_rides(pings_df).select(*cols)
    split = motion.ping_rides(pings_df, rows_per_block=rows_per_block).select(*cols)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0


def test_split_vehicles_on_the_topics(spark, sf001):
    raw = read_table(spark, sf001, "messages")
    cols = [*RECORD_ID, "has_prev", "has_next", "Duration", "prev_offset"]
    whole = messages.message_rides(raw).select(*cols)
    split = messages.message_rides(raw, rows_per_block=50).select(*cols)
    assert whole.count() == split.count() == messages.extract_rides(spark, sf001).count()
    assert whole.exceptAll(split).count() == 0


def test_split_runs_and_prefix_maxima(spark, sf001):
    pings_df = read_table(spark, sf001, "pings")
    for fn in (reports.vehicle_duties, reports.stop_dwells, reports.gps_gaps):
        assert fn(pings_df).exceptAll(fn(pings_df, rows_per_block=40)).count() == 0
    records = distinct_records(read_table(spark, sf001, "messages"))
    whole = reports.out_of_order_arrivals(records)
    assert whole.exceptAll(reports.out_of_order_arrivals(records, rows_per_block=100)).count() == 0


def test_decoded_ping_table_orders_seq_by_arrival(spark, sf001):
    table = messages.decode_messages_to_pings(spark, sf001)
    rides = messages.extract_rides(spark, sf001)
    assert table.count() == rides.count() == table.select("seq").distinct().count()
    by_seq = [tuple(r) for r in table.orderBy("seq").select("arrival_ts", "partition", "offset", "topic").collect()]
    assert by_seq == sorted(by_seq)
    kinds = {r["topic"]: r["vehicle_type"] for r in read_table(spark, sf001, "vehicle_kinds").collect()}
    for r in table.select("topic", "vehicle_type").distinct().collect():
        assert kinds.get(r["topic"]) == r["vehicle_type"]


def test_row_ids_are_stable_unique_and_uuid_shaped(spark, sf001):
    first = pings.row_id(spark, sf001)
    again = pings.row_id(spark, sf001)
    assert first.exceptAll(again).count() == 0
    assert first.count() == first.select("Uuid").distinct().count() == pings.delayed_emit(spark, sf001).count()
    assert first.filter(~F.col("Uuid").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0


PING_JSON = "Lines string, Lon double, VehicleNumber string, Time string, Lat double, Brigade string"
SIX = ["Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade"]


def test_encoded_messages_decode_to_the_stored_pings(spark, sf001):
    encoded = pings.encode_messages(spark, sf001)
    stored = read_table(spark, sf001, "pings").select("seq", *SIX)
    decoded = encoded.select("seq", F.from_json("value", PING_JSON).alias("j")).select("seq", "j.*")
    assert decoded.exceptAll(stored).count() == 0 and stored.exceptAll(decoded).count() == 0


def test_message_sink_publishes_each_ping_once_on_its_topic(spark, sf001):
    from fleetpulse.plans import sinks
    published = sinks.message_sink(spark, sf001)
    stored = read_table(spark, sf001, "pings")
    kinds = read_table(spark, sf001, "vehicle_kinds")
    expected = stored.join(kinds.select("vehicle_type", "topic"), "vehicle_type").select("seq", "topic", F.col("VehicleNumber").alias("key"))
    assert published.select("seq", "topic", "key").exceptAll(expected).count() == 0
    assert published.count() == expected.count()
    decoded = published.select("seq", F.from_json("value", PING_JSON).alias("j")).select("seq", "j.*")
    assert decoded.exceptAll(stored.select("seq", *SIX)).count() == 0


def test_dropping_landing_copies_keeps_each_record_once(spark):
    from fleetpulse.schemas import MESSAGES
    from fleetpulse.sources.messages import drop_landing_copies
    # Made-up records: one landed fifty times, the rest once.
    rows = [("t", 0, 1, None, "copied", None)] * 50 + [("t", 0, i, "k", f"v{i}", None) for i in range(2, 40)]
    df = spark.createDataFrame(rows, MESSAGES).withColumn("arrival_ts", F.current_timestamp())
    kept = drop_landing_copies(df)
    assert kept.count() == 39
    assert kept.select(*RECORD_ID).distinct().count() == 39
    assert sorted(tuple(r) for r in kept.drop("arrival_ts").collect()) == sorted(
        tuple(r) for r in distinct_records(df).drop("arrival_ts").collect())
