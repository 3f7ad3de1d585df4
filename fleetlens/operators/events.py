"""Trip event messages: decode, encode, quarantine and schema-drift checks.

A message value is UTF-8 text of one JSON object with ten fields.  Decoding is
``from_json`` with the declared event schema: a field that is missing, null or
of another JSON kind becomes NULL, extra fields are ignored, and anything that
is not one JSON object gives all fields NULL.  Kind checks use Spark's variant
type, which records the JSON kind of each value as parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.once import computed_once
from fleetlens.schemas import EVENT_FIELD_KINDS, EVENT_FIELDS, EVENT_SCHEMA

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range of
# Spark's timestamp type.  A payload time outside it (such as milliseconds
# written where seconds belong) has no event time.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def message_text(value: str | Column = "value") -> Column:
    """The value as text when it is valid UTF-8 that ends like a JSON object, else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(v) & text.rlike(r"^\s*\{[\s\S]*\}\s*$"), text)


def json_object(value: str | Column = "value") -> Column:
    """The value as a variant if it is exactly one JSON object, else NULL.

    The parser ignores what follows the first JSON value.  As the first item of a
    list that must end right after it, the object can't be followed by anything.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), message_text(value), F.lit(',"end"]')))

    def first_if_alone(items: Column) -> Column:
        return F.when(F.try_variant_get(items, "$[1]", "string") == "end", F.try_variant_get(items, "$[0]", "variant"))

    # Through an array of one, so that both look-ups share one parse.
    return F.transform(F.array(listed), first_if_alone)[0]


def event_time(seconds: str | Column = "timestamp") -> Column:
    """Event time from the payload's epoch seconds (not the record's own timestamp).

    NULL when the seconds fall outside the timestamp range (years 1 to 9999).
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def decode_events(df: DataFrame, column: str = "value", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per record: ``keep`` columns, the ten decoded fields and pickup_datetime.

    A field is taken only when its JSON kind fits (integers for ids, counts and
    times; any number for amounts; strings for labels), so ``"3"`` is no count
    and a number is no zone.  Works on batch and streaming frames; undecodable
    records still give a row.
    """
    parsed = computed_once(df, [*[F.col(k) for k in keep], json_object(column).alias("__v")])
    v = F.col("__v")
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    fields = []
    for f in EVENT_SCHEMA.fields:
        kind = _kind(v, f.name)
        fits = is_object & kind_matches(kind, EVENT_FIELD_KINDS[f.name])
        fields.append(F.when(fits, F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString())).alias(f.name))
    decoded = computed_once(parsed, [*[F.col(k) for k in keep], *fields])
    return decoded.withColumn("pickup_datetime", event_time("timestamp"))


def with_event_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    return df.withColumn("pickup_datetime", event_time(column))


def encode_events(trips: DataFrame) -> DataFrame:
    """Trips as event messages: a JSON ``value`` in the ten-field event format.

    Payment labels become snake case ("Credit card" -> "credit_card"), the event
    time is the pickup's whole epoch seconds, and NULL values are left out.
    """
    payment = F.regexp_replace(F.lower(F.col("payment_type")), " ", "_")
    event = F.struct(
        F.col("trip_id"), F.col("pickup_zone"), F.col("dropoff_zone"), F.col("passenger_count"),
        F.col("trip_distance"), F.col("fare_amount"), F.col("tip_amount"), F.col("total_amount"),
        payment.alias("payment_type"), F.unix_seconds("pickup_datetime").alias("timestamp"))
    return trips.select(F.to_json(event).alias("value"))


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def kind_matches(kind: Column, expected: str) -> Column:
    """Whether a variant kind name is an acceptable JSON kind for the field."""
    if expected == "integer":
        return kind == "BIGINT"
    if expected == "number":
        return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return kind == "STRING"


def field_kinds(df: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per record: whether it is one JSON object, and each field's JSON kind.

    ``<field>__kind`` is NULL when the field is missing, ``VOID`` for JSON null,
    else the variant kind (``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``STRING``...).
    ``__extra`` tells whether the object holds fields outside the ten.
    """
    parsed = computed_once(df, [*[F.col(k) for k in keep], F.col(column),
                                json_object(column).alias("__v")])
    v = F.col("__v")
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    cols = [*[F.col(k) for k in keep], F.col(column), is_object.alias("__object")]
    cols += [_kind(v, f).alias(f"{f}__kind") for f in EVENT_FIELDS]
    known = F.array(*[F.lit(f) for f in EVENT_FIELDS])
    keys = F.when(is_object, F.json_object_keys(v.cast("string")))
    cols.append(F.coalesce(F.size(F.array_except(keys, known)) > 0, F.lit(False)).alias("__extra"))
    return computed_once(parsed, cols)


def undecodable_messages(df: DataFrame) -> DataFrame:
    """Records that cannot be used, with the first reason that applies.

    ``empty`` (NULL or zero bytes), ``not_json`` (invalid UTF-8 or not one JSON
    object), ``no_event_time`` (timestamp missing, null or not an integer),
    ``bad_field`` (another field present, not null, of the wrong kind).  Works on
    batch and streaming frames (stateless).
    """
    kinds = field_kinds(df, keep=("partition", "offset"))
    bad_field = F.lit(False)
    for f in EVENT_FIELDS:
        if f == "timestamp":
            continue
        k = F.col(f"{f}__kind")
        bad_field = bad_field | (k.isNotNull() & (k != "VOID") & ~kind_matches(k, EVENT_FIELD_KINDS[f]))
    ts = F.col("timestamp__kind")
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
        .when(~F.coalesce(F.col("__object"), F.lit(False)), F.lit("not_json"))
        .when(ts.isNull() | ~kind_matches(ts, "integer"), F.lit("no_event_time"))
        .when(bad_field, F.lit("bad_field"))
    )
    return (kinds.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def event_field_faults(df: DataFrame) -> DataFrame:
    """Per event field: objects missing it, holding JSON null, holding a wrong kind.

    Only records whose value is one JSON object count; copies count each time.
    One aggregation over one scan, unpivoted to one row per field.
    """
    kinds = field_kinds(df).where(F.col("__object"))
    aggs = []
    for f in EVENT_FIELDS:
        k = F.col(f"{f}__kind")
        aggs += [F.count_if(k.isNull()).alias(f"{f}__missing"), F.count_if(k == "VOID").alias(f"{f}__null"),
                 F.count_if(k.isNotNull() & (k != "VOID") & ~kind_matches(k, EVENT_FIELD_KINDS[f])).alias(f"{f}__wrong")]
    aggs.append(F.count_if(F.col("__extra")).alias("__extra"))
    wide = kinds.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("field"), F.col(f"{f}__missing").cast("long").alias("missing"),
                        F.col(f"{f}__null").cast("long").alias("null_value"),
                        F.col(f"{f}__wrong").cast("long").alias("wrong_kind")) for f in EVENT_FIELDS]
    return wide.select(F.explode(F.array(*entries)).alias("e"), F.col("__extra").cast("long").alias("extra_field_objects")) \
        .select("e.*", "extra_field_objects")
