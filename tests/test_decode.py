"""Decoding messages and snapshots: skipped, rejected (with reasons) and valid records.

Every message and snapshot body below is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.codes import numeric_code
from fleetpulse.functions.fixtime import fix_millis, parse_fix_time
from fleetpulse.operators.decode import classify_values, with_members
from fleetpulse.operators.encode import encode_ping
from fleetpulse.operators.snapshot import fleet_counts, kept_elements, scan_snapshots, snapshot_elements
from fleetpulse.schemas import SNAPSHOTS

GOOD = '{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01 12:00:00","Lat":52.23,"Brigade":"3"}'

CASES = [
    (GOOD, "valid", None),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01 12:00:00","Lat":52.23,"Brigade":"3","Speed":9,"Odometer":5}', "valid", None),
    ('{"Lines":17,"Lon":21,"VehicleNumber":"1001 ","Time":"2021-03-01 12:00:00.123","Lat":52,"Brigade":"3"}', "valid", None),
    ("", "skipped", None),
    (" ", "skipped", None),
    (" \t ", "skipped", None),
    ("null", "skipped", None),
    (None, "skipped", None),
    ('{"Lines":', "rejected", "not_json"),
    ("42", "rejected", "not_json"),
    ("[" + GOOD + "]", "rejected", "not_json"),
    ("{'Lines':'17'}", "rejected", "not_json"),
    (GOOD + " x", "rejected", "not_json"),
    (GOOD + "]", "rejected", "not_json"),
    (GOOD + "," + GOOD, "rejected", "not_json"),
    ("{}", "rejected", "missing_field"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01 12:00:00","Brigade":"3"}', "rejected", "missing_field"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01 12:00:00","lat":52.23,"Brigade":"3"}', "rejected", "missing_field"),
    ('{"Lines":"17","Lon":"21.0","VehicleNumber":"1001","Time":"2021-03-01 12:00:00","Lat":52.23,"Brigade":"3"}', "rejected", "bad_type"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":1001,"Time":"2021-03-01 12:00:00","Lat":52.23,"Brigade":"3"}', "rejected", "bad_type"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01 12:00:00","Lat":null,"Brigade":"3"}', "rejected", "bad_type"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01T12:00:00","Lat":52.23,"Brigade":"3"}', "rejected", "bad_time"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-02-30 12:00:00","Lat":52.23,"Brigade":"3"}', "rejected", "bad_time"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01 25:00:00","Lat":52.23,"Brigade":"3"}', "rejected", "bad_time"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01  12:00:00","Lat":52.23,"Brigade":"3"}', "rejected", "bad_time"),
    ('{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01","Lat":52.23,"Brigade":"3"}', "rejected", "bad_time"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "id int, value string")
    return {r["id"]: r for r in classify_values(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_status_and_reason(classified, index):
    _, status, reason = CASES[index]
    row = classified[index]
    assert (row["status"], row["reason"]) == (status, reason)


def test_valid_fields_bind_as_sent(classified):
    assert classified[0]["Speed"] == 1.11 and classified[0]["Lon"] == 21.01
    assert classified[1]["Speed"] == 9.0
    third = classified[2]
    assert third["Lines"] == "17" and third["Lon"] == 21.0 and third["VehicleNumber"] == "1001 "
    assert third["Time"] == "2021-03-01 12:00:00.123"


def test_encode_then_decode_gives_back_the_same_values(spark):
    rows = [("17", 21.088012000000003, "x\"y", None, 0.1 + 0.2, ""), (None, 1e-7, "1001", "2021-03-01 12:00:00", 52.23, "3")]
    df = spark.createDataFrame(rows, "Lines string, Lon double, VehicleNumber string, Time string, Lat double, Brigade string")
    encoded = df.select(encode_ping().alias("value"), *df.columns)
    back = encoded.select(F.from_json("value", "Lines string, Lon double, VehicleNumber string, Time string, Lat double, Brigade string").alias("j"), *df.columns)
    for r in back.collect():
        assert tuple(r["j"]) == tuple(r[c] for c in df.columns)
    first = encoded.first()["value"]
    assert first.index('"Lines"') < first.index('"Lon"') < first.index('"VehicleNumber"') < first.index('"Time"')
    assert '"Time":null' in first


def test_numeric_codes(spark):
    codes = {"17": 17.0, "010": 10.0, "1E2": 100.0, "-3": -3.0, "N01": None, "L-1": None, "M1": None,
             "": None, "12/2": None, "E-3": None, " 17": None}
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r["code"]: r["v"] for r in df.select("code", numeric_code(F.col("code")).alias("v")).collect()}
    assert got == codes


def test_fix_time_reads_wall_clock_without_rollover(spark):
    times = {"2021-03-01 12:00:00.7": 700, "2021-03-01 12:00:00.123": 123, "2021-3-1 12:0:0": 0,
             "2021-03-01 12:00:00.1239": 123}
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = df.select("t", (fix_millis(parse_fix_time(F.col("t"))) % 1000).alias("ms")).collect()
    assert {r["t"]: r["ms"] for r in got} == times


def test_fix_time_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2021-03-28 01:59:55", "2021-03-28 03:00:05")], "a string, b string")
        ms = df.select((fix_millis(parse_fix_time(F.col("b"))) - fix_millis(parse_fix_time(F.col("a")))).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ms == 3_610_000


def _snapshots(spark, bodies, first=0):
    rows = [(f"vehicle_type=1/20210301T1200{i:02d}-00.json", 1, None, b) for i, b in enumerate(bodies, start=first)]
    return spark.createDataFrame(rows, SNAPSHOTS).withColumn("fetched_at", F.current_timestamp())


def test_snapshot_scan_and_elements(spark):
    element = GOOD
    bodies = ['{"result":[]}', '{"result":"request refused"}', "{}", '{"result":[' + element + ",",
              '{"result":[' + element + ',7,null,{"VehicleNumber":"9"}]}']
    snaps = _snapshots(spark, bodies).union(_snapshots(spark, bodies[-1:], first=4))  # the last one landed twice
    scan = {r["snapshot_id"][-10:-8]: (r["has_result"], r["elements"]) for r in scan_snapshots(snaps).collect()}
    assert scan == {"00": (True, 0), "01": (False, None), "02": (False, None), "03": (False, None), "04": (True, 4)}
    elements = snapshot_elements(snaps)
    kept = kept_elements(elements).collect()
    assert [(r["pos"], r["VehicleNumber"]) for r in kept] == [(0, "1001")]
    counts = {r["snapshot_id"][-10:-8]: (r["elements"], r["kept"], r["rejected"], r["vehicles"]) for r in fleet_counts(elements).collect()}
    assert counts == {"00": (0, 0, 0, 0), "04": (4, 1, 3, 1)}


def test_strict_mode_fails_on_a_rejected_record(spark):
    from pyspark.errors import PySparkException
    from fleetpulse.operators.decode import require_all_valid
    df = spark.createDataFrame([(GOOD,), ("{}",)], "value string")
    with pytest.raises(PySparkException):
        require_all_valid(classify_values(df)).collect()
    assert require_all_valid(classify_values(df.limit(1))).count() == 1


def test_strict_codes_fail_on_a_non_numeric_code(spark):
    from pyspark.errors import PySparkException
    from fleetpulse.functions.codes import strict_numeric_code
    df = spark.createDataFrame([("010",), ("N01",)], "code string")
    with pytest.raises(PySparkException):
        df.select(strict_numeric_code(F.col("code"))).collect()


# Made-up messages: a repeated field name, and route codes sent as numbers.
REPEATED = '{"Lines":"17","Lon":21.0,"VehicleNumber":"9","Time":"2024-05-06 07:00:00","Lat":52.5,"Lat":52.0,"Brigade":"1"}'


def test_a_repeated_field_name_keeps_the_ride(spark):
    odd = REPEATED.replace('"Brigade":"1"', '"Brigade":"1","Note":{"a":1,"a":2}')
    texts = spark.createDataFrame([(1, REPEATED), (2, odd), (3, REPEATED + "x"), (4, REPEATED + ",1")], "n int, value string")
    found = {r["n"]: (r["reason"], r["Lat"]) for r in classify_values(texts).collect()}
    assert found == {1: (None, 52.0), 2: (None, 52.0), 3: ("not_json", None), 4: ("not_json", None)}


def test_a_repeated_field_name_in_a_snapshot_loses_no_ping(spark):
    body = '{"result":[' + REPEATED + ',' + REPEATED.replace('"Lat":52.5,', '') + ',null,5]}'
    snapshots = spark.createDataFrame([("a", 1, None, body)], "snapshot_id string, vehicle_type int, fetched_at timestamp, body string")
    rows = snapshot_elements(snapshots).orderBy("pos").collect()
    assert [(r["pos"], r["reason"], r["Lat"]) for r in rows] == [
        (0, None, 52.0), (1, None, 52.0), (2, "not_json", None), (3, "not_json", None)]


def test_a_numeric_route_code_keeps_its_text(spark):
    codes = ["100.0", "1e2", "-0", "17.50", "17"]
    texts = spark.createDataFrame([(REPEATED.replace('"Lat":52.5,', '').replace('"17"', c),) for c in codes], "value string")
    assert sorted(r["Lines"] for r in classify_values(texts).collect()) == sorted(codes)


def test_members_have_their_last_value_and_only_objects_have_any(spark):
    """Made-up texts with repeated names, trailing text and other values than objects."""
    texts = [' {"a":1,"b ":null,"a":"x","c":[1],"d":{"e":1},"F":true} ', "{}", "[1]", '{"a":1} x', "{'a':1}", "", None]
    rows = with_members(spark.createDataFrame(list(enumerate(texts)), "id int, value string"), "value", "members").collect()
    found = {r["id"]: r["members"] and sorted(tuple(m) for m in r["members"]) for r in rows}
    assert found[0] == [("F", "boolean"), ("a", "string"), ("b ", "null"), ("c", "array"), ("d", "object")]
    assert found[1] == [] and all(found[i] is None for i in range(2, 7))


def test_plain_pings_are_read_without_the_json_checks_and_give_the_same(spark):
    """Made-up texts: plain pings, and others that differ from them in one place."""
    from fleetpulse.operators import decode

    ping = '{"Lines":"%s","Lon":%s,"VehicleNumber":"7","Time":"%s","Lat":52.25,"Brigade":"3"%s}'
    time = "2026-03-02 08:52:33"
    plain = [ping % ("17", "21.5", time, ""), ping % ("N 1", "-21.125", time, ',"Speed":4.5'),
             ping % ("17", "21.5", "2026-02-30 08:52:33", ""), ping % ("17", "21.5", "2026-3-2 8:52:33", "")]
    others = [ping % ("17", "-0.0", time, ""), ping % ("17", "01.5", time, ""), ping % ("\\u0041", "21.5", time, ""),
              ping % ("\u00e9", "21.5", time, ""), ping % ("17", '"21.5"', time, ""), ping % ("17", "21.5", time, ',"Speed":"x"'),
              ping % ("17", "21.5", time, "") + " x", ping % ("17", "21.5", time, "") + "\n", "", "null"]
    texts = spark.createDataFrame(list(enumerate(plain + others)), "id int, value string")
    matched = texts.where(F.col("value").rlike(decode.PLAIN_PING)).collect()
    assert sorted(r["id"] for r in matched) == list(range(len(plain)))
    checked = decode.bind_ping(decode.with_json_object(texts, "value", "_obj"), "_obj", decode.is_skipped(F.col("value")),
                               F.col("value"))
    assert sorted(map(repr, decode.classify_values(texts).collect())) == sorted(map(repr, checked.collect()))


def test_the_field_profile_sorts_no_lists_of_fields(spark, sf0001):
    from fleetpulse.plans.messages import message_field_profile
    profile = message_field_profile(spark, sf0001)
    assert "SortAggregate" not in profile._jdf.queryExecution().executedPlan().toString()


def test_texts_are_read_once_whatever_their_form(spark, scratch):
    """Texts made up for the test: a plain ping, one with another field order, a broken one, and nothing."""
    plain = '{"Lines": "1", "Lon": 21.5, "VehicleNumber": "7", "Time": "2024-05-06 07:00:0%d", "Lat": 52.5, "Brigade": "1"}'
    texts = [plain % 1, plain.replace("%d", "x"), '{"Speed": 3.5, ' + (plain % 2)[1:], "{broken", "", None, "null"]
    spark.createDataFrame(list(enumerate(texts)), "id int, value string").write.parquet(f"{scratch}/texts")
    found = classify_values(spark.read.parquet(f"{scratch}/texts"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert [(r["status"], r["reason"], r["Time"], r["Speed"]) for r in found.orderBy("id").collect()] == [
        ("valid", None, "2024-05-06 07:00:01", 1.11), ("rejected", "bad_time", None, None), ("valid", None, "2024-05-06 07:00:02", 3.5),
        ("rejected", "not_json", None, None), *[("skipped", None, None, None)] * 3]
