"""Decoding position messages: skip blank ones, validate JSON, bind typed rides, quarantine the rest.

Each message is parsed once, on the JVM, into a VARIANT. Validation is strict: the value must be
exactly one JSON object (double quotes only, nothing after it), the six ping fields must be
present with the right JSON types (names are case-sensitive), and ``Time`` must be a real
date-time. Invalid records get the first reason that applies and never reach vehicle state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.functions.fixtime import parse_fix_time
from fleetpulse.schemas import DEFAULT_MESSAGE_SPEED, PING_FIELDS

SKIPPED = "skipped"
REJECTED = "rejected"
VALID = "valid"

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
BAD_TIME = "bad_time"

# The fields a ping may have, each kept with its JSON type.
_ANY_FIELDS = "struct<" + ",".join(f"{n}:variant" for n in (*PING_FIELDS, "Speed", "result")) + ">"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMERIC_LINES = r'"Lines"\s*:\s*(-?[0-9][0-9.eE+-]*)'

# A ping as the feed writes it: its fields in order, in printable ASCII with nothing escaped, perhaps a speed at the end.
# Groups, counted repeats or other characters would make the match several times slower.
_TEXT, _NUMBER = r'"[ !#-\[\]-~]*"', r"-?[1-9][0-9]*\.[0-9]+"
PLAIN_PING = (r"^\{" + ", ?".join(f'"{n}": ?{_NUMBER if n in ("Lon", "Lat") else _TEXT}' for n in PING_FIELDS)
              + rf'(, ?"Speed": ?{_NUMBER})?\}}\z')
_PLAIN_FIELDS = "Lines string, Lon double, VehicleNumber string, Time string, Lat double, Brigade string, Speed double"

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def is_skipped(value: Column) -> Column:
    """A message that carries nothing: null, empty, only white space, or the text ``null``."""
    return value.isNull() | value.rlike(r"^\s*$") | (value == F.lit("null"))


def without_repeated_names(text: Column) -> Column:
    """A JSON object that repeats a field name, as a VARIANT with the fields of a ping and the last
    value of each. The VARIANT parser itself refuses such a text as a whole."""
    return F.try_parse_json(F.to_json(F.from_json(text, _ANY_FIELDS, _STRICT)))


def with_json_object(df: DataFrame, value_col: str, alias: str) -> DataFrame:
    """Add ``alias``: the text column as a VARIANT object when it is exactly one well-formed JSON
    object, else NULL.

    The parser stops after the first complete value, so the text is parsed inside an array
    closed by its own MD5 digest: trailing text either fails the parse or ends the array before
    the digest, which the check then misses. The parse is a column of its own so the optimizer
    keeps one parse per row. Only texts that fail it are parsed again, in case they just repeat a
    field name.
    """
    value = F.col(value_col)
    with_digest = df.withColumn("_digest", F.md5(value))
    digest = F.col("_digest")
    in_array = F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]'))
    parsed = with_digest.withColumn("_wrapped", F.try_parse_json(in_array))
    wrapped = F.col("_wrapped")
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    complete = ((F.try_variant_get(wrapped, "$[1]", "string") == digest)
                & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    is_object = F.schema_of_variant(first).startswith("OBJECT<")
    texts = F.from_json(in_array, "array<string>", _STRICT)
    repeats_names = (wrapped.isNull() & value.rlike(r"^\s*\{") & (F.size(texts) == 2)
                     & (F.get(texts, F.lit(1)) == digest))
    return (parsed.withColumn(alias, F.when(complete & is_object, first)
                              .when(repeats_names, without_repeated_names(value)))
            .drop("_wrapped", "_digest"))


def _field_type(obj: Column, name: str) -> Column:
    # JSON type of one field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null),
    # OBJECT<...> or ARRAY<...>; NULL when the field is absent.
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def _is_number(type_name: Column) -> Column:
    return type_name.rlike(_NUMBER_TYPE)


def _fenced(df: DataFrame, column: str) -> DataFrame:
    """Re-expose ``column`` through a one-element generator.

    A filter on a projected column is rewritten in terms of the projection's inputs and pushed
    below it; for the status that would copy the whole JSON decode into the filter and parse
    every message twice. A generator's output cannot be pushed through, so the decode runs once.
    """
    hidden = f"_{column}_inner"
    return (df.withColumnRenamed(column, hidden)
            .select("*", F.explode(F.array(F.col(hidden))).alias(column))
            .drop(hidden))


def _lines_text(obj: Column, is_number: Column, text: Column | None) -> Column:
    """The route code; a numeric one as it is written in ``text``, where that is known."""
    lines = F.try_variant_get(obj, "$.Lines", "string")
    if text is None:
        return lines
    written = F.regexp_extract_all(text, F.lit(_NUMERIC_LINES))
    return F.when(is_number & (F.size(written) == 1), F.get(written, F.lit(0))).otherwise(lines)


def bind_ping(df: DataFrame, obj: str, skipped: Column | None = None, text: Column | None = None) -> DataFrame:
    """Add ``status``, ``reason`` and the bound ride fields for the VARIANT column ``obj``.

    ``obj`` is NULL when the text was not one JSON object; it is dropped from the output. ``text`` is
    the JSON text itself, where there is one. Ride fields are ``Lines`` (a numeric route code becomes
    its text), ``Lon``, ``VehicleNumber`` (exactly as sent), ``Time`` (the GPS
    time string), ``Lat``, ``Brigade`` and ``Speed`` (the numeric Speed field, else 1.11); they
    are NULL unless the status is valid.
    """
    skip = skipped if skipped is not None else F.lit(False)
    o = F.col(obj)
    names = ("Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade", "Speed")
    typed = df.select("*", *[_field_type(o, n).alias(f"_t_{n}") for n in names])

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    missing = F.lit(False)
    for name in names[:-1]:
        missing = missing | t(name).isNull()
    bad_type = ~((t("VehicleNumber") == "STRING") & (t("Time") == "STRING") & (t("Brigade") == "STRING")
                 & ((t("Lines") == "STRING") | _is_number(t("Lines")))
                 & _is_number(t("Lon")) & _is_number(t("Lat")))
    with_time = typed.withColumn("_time", F.try_variant_get(o, "$.Time", "string"))
    bad_time = parse_fix_time(F.col("_time")).isNull()
    reason = (F.when(skip, F.lit(None).cast("string"))
              .when(o.isNull(), F.lit(NOT_JSON))
              .when(missing, F.lit(MISSING_FIELD))
              .when(bad_type, F.lit(BAD_TYPE))
              .when(bad_time, F.lit(BAD_TIME)))
    with_reason = with_time.withColumn("_skip", skip).withColumn("reason", reason)
    status = (F.when(F.col("_skip"), F.lit(SKIPPED))
              .when(F.col("reason").isNotNull(), F.lit(REJECTED))
              .otherwise(F.lit(VALID)))
    out = _fenced(with_reason.withColumn("status", status), "status")
    ok = F.col("status") == VALID
    speed = F.when(_is_number(t("Speed")), F.try_variant_get(o, "$.Speed", "double")).otherwise(
        F.lit(DEFAULT_MESSAGE_SPEED))
    return out.select(
        *[c for c in df.columns if c != obj],
        "status",
        "reason",
        F.when(ok, _lines_text(o, _is_number(t("Lines")), text)).alias("Lines"),
        F.when(ok, F.try_variant_get(o, "$.Lon", "double")).alias("Lon"),
        F.when(ok, F.try_variant_get(o, "$.VehicleNumber", "string")).alias("VehicleNumber"),
        F.when(ok, F.col("_time")).alias("Time"),
        F.when(ok, F.try_variant_get(o, "$.Lat", "double")).alias("Lat"),
        F.when(ok, F.try_variant_get(o, "$.Brigade", "string")).alias("Brigade"),
        F.when(ok, speed).alias("Speed"),
    )


def classify_values(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Classify message texts as skipped, rejected (with a reason) or valid rides.

    Nearly all texts are plain pings, of which only the time can be wrong. They need none of the checks that the others
    go through and are read many times as fast without them. Every text is looked at once: those checks get NULL for a
    plain ping, which costs them next to nothing.
    """
    value, plain, ping = F.col(value_col), F.col("_plain"), F.col("_ping")
    marked = _fenced(df.withColumn("_plain", F.coalesce(value.rlike(PLAIN_PING), F.lit(False))), "_plain")
    read = _fenced(marked.withColumn("_ping", F.when(plain, F.from_json(value_col, _PLAIN_FIELDS))), "_ping")
    others = with_json_object(read.withColumn("_other", F.when(~plain, value)), "_other", "_obj")
    bound = bind_ping(others, "_obj", ~plain & is_skipped(value), F.col("_other"))
    timed = _fenced(bound.withColumn("_timed", plain & parse_fix_time(ping["Time"]).isNotNull()), "_timed")
    fields = {n: ping[n] for n in PING_FIELDS} | {"Speed": F.coalesce(ping["Speed"], F.lit(DEFAULT_MESSAGE_SPEED))}

    def either(of_plain: Column, name: str) -> Column:
        return F.when(plain, of_plain).otherwise(F.col(name)).alias(name)

    valid = F.col("_timed")
    return timed.select(
        *df.columns, either(F.when(valid, F.lit(VALID)).otherwise(F.lit(REJECTED)), "status"),
        either(F.when(~valid, F.lit(BAD_TIME)), "reason"), *[either(F.when(valid, c), n) for n, c in fields.items()])


def parse_flags(records: DataFrame) -> DataFrame:
    """Non-skipped records with ``parsed`` = whether the value is exactly one JSON object."""
    value = F.col("value")
    kept = with_json_object(records.filter(~is_skipped(value)), "value", "_obj")
    return kept.select("topic", "partition", "offset", F.col("_obj").isNotNull().alias("parsed"))


def with_members(df: DataFrame, value_col: str, alias: str) -> DataFrame:
    """Add ``alias``: the top-level members of a text that is exactly one well-formed JSON object, as an array of (field,
    json_type); NULL for other texts. Of a repeated name, the last value counts."""
    entries = F.map_entries(F.from_json(value_col, "map<string,variant>", _STRICT))
    names = F.transform(entries, lambda e: e["key"])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    own = F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)

    def member(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        named = (F.when(_is_number(kind), F.lit("number")).when(kind == "VOID", F.lit("null"))
                 .otherwise(F.lower(F.substring_index(kind, "<", 1))))
        return F.struct(entry["key"].alias("field"), named.alias("json_type"))

    return (with_json_object(df, value_col, "_obj")
            .withColumn(alias, F.when(F.col("_obj").isNotNull(), F.transform(own, member))).drop("_obj"))


def valid_rides(classified: DataFrame) -> DataFrame:
    """Rows of a classified table whose record binds to a ride."""
    return classified.filter(F.col("status") == VALID).drop("status", "reason")


def rejects(classified: DataFrame) -> DataFrame:
    """Rows of a classified table that failed validation, with the reason."""
    return classified.filter(F.col("status") == REJECTED)


def require_all_valid(classified: DataFrame) -> DataFrame:
    """Strict mode: fail the query at the first rejected record instead of quarantining it."""
    return classified.withColumn(
        "status",
        F.when(F.col("status") == REJECTED,
               F.raise_error(F.concat(F.lit("rejected message: "), F.col("reason"))).cast("string"))
        .otherwise(F.col("status")),
    )
