"""Parsing exported trip CSV files from their text lines, with a reason for every rejected line.

Input is one row per text line (file_name, line_number, line), the way a text
reader returns a folder of CSV files.  Each line loses one leading byte-order
mark and one trailing carriage return; empty lines and header lines are
skipped.  Fields split at commas, a field opening with a double quote running
to the next double quote.  A line becomes a typed trip when it has exactly 12
fields and every non-empty field parses; empty fields are NULL.  All of it is
Spark column expressions (no Python), and each line is split and parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.once import computed_once
from fleetlens.schemas import TRIP_COLUMNS, TRIP_SCHEMA

HEADER = ",".join(TRIP_COLUMNS)

# Patterns of acceptable field text.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# One field per match: the comma before it, then a quoted run or plain text.
FIELD_PATTERN = r',("[^"]*"|[^,]*)'


def cleaned_line(line: str | Column = "line") -> Column:
    """The line without one leading U+FEFF and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Array of raw fields; a leading comma makes every field one non-empty match."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def field_value(field: Column) -> Column:
    """Unquoted field text, NULL when empty."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    text = F.when(quoted, F.regexp_replace(field, r'^"|"$', "")).otherwise(field)
    return F.when(text != "", text)


def parse_field(text: Column, name: str) -> tuple[Column, Column]:
    """(typed value, parses) for the field of trip column ``name``; empty text parses as NULL."""
    dtype = TRIP_SCHEMA[name].dataType.simpleString()
    if dtype in ("bigint", "int"):
        value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    elif dtype == "timestamp":
        value = F.when(text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))
    elif dtype == "double":
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    else:
        value = text
    return value, text.isNull() | value.isNotNull()


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with ``status`` ("accepted" or a rejection reason) and typed fields.

    Rejection reasons: ``field_count`` when the field count is not 12, else
    ``bad_value``.  Skipped lines (empty or header) do not appear.  Three
    projections, each computed once per line: split and unquote, parse each
    field, then judge the line.
    """
    text = cleaned_line("line")
    kept = lines.select("file_name", "line_number", "line", text.alias("__text")) \
        .where((F.col("__text") != "") & (F.col("__text") != HEADER))
    ids = [F.col("file_name"), F.col("line_number"), F.col("line")]
    texts = computed_once(kept, ids + [F.transform(split_fields(F.col("__text")), field_value).alias("__texts")])
    parsed_cols, checks = [], []
    for i, name in enumerate(TRIP_COLUMNS):
        value, parses = parse_field(F.get(F.col("__texts"), i), name)
        parsed_cols.append(value.alias(name))
        checks.append(parses.alias(f"__ok{i}"))
    typed = computed_once(texts, ids + [F.size("__texts").alias("__n")] + parsed_cols + checks)
    count_ok = F.col("__n") == len(TRIP_COLUMNS)
    all_ok = F.lit(True)
    for i in range(len(TRIP_COLUMNS)):
        all_ok = all_ok & F.col(f"__ok{i}")
    status = F.when(~count_ok, F.lit("field_count")).when(~all_ok, F.lit("bad_value")).otherwise(F.lit("accepted"))
    return typed.select(*ids, status.alias("status"), *[F.when(count_ok, F.col(n)).alias(n) for n in TRIP_COLUMNS])


def accepted_trips(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed trips: file_name, line_number and the 12 trip columns."""
    return parsed.where(F.col("status") == "accepted").select("file_name", "line_number", *TRIP_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become trips: file_name, line_number, the stored line and the reason."""
    return parsed.where(F.col("status") != "accepted").select(
        "file_name", "line_number", "line", F.col("status").alias("reason"))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per header column, the first of int, bigint, double, timestamp, string accepting every value.

    Only non-skipped lines with exactly 12 fields count; one odd value widens a
    column to string; a column without any non-empty value is string.  One
    aggregation over one scan.
    """
    text = cleaned_line("line")
    kept = lines.select(text.alias("__text")).where((F.col("__text") != "") & (F.col("__text") != HEADER))
    fields = computed_once(kept, [F.transform(split_fields(F.col("__text")), field_value).alias("__fields")]) \
        .where(F.size("__fields") == len(TRIP_COLUMNS))
    aggs = []
    for i, name in enumerate(TRIP_COLUMNS):
        v = F.get(F.col("__fields"), i)
        is_int = v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull()
        is_long = v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()
        is_double = v.rlike(DECIMAL_PATTERN) & v.try_cast("double").isNotNull()
        is_ts = ((v.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(v, F.lit(TIMESTAMP_FORMAT)).isNotNull())
                 | (v.rlike(ISO_TIMESTAMP_PATTERN) & F.try_to_timestamp(v, F.lit(ISO_TIMESTAMP_FORMAT)).isNotNull()))
        present = v.isNotNull()
        aggs += [F.count_if(present).alias(f"{i}_n"), F.count_if(present & ~is_int).alias(f"{i}_int"),
                 F.count_if(present & ~is_long).alias(f"{i}_bigint"),
                 F.count_if(present & ~is_double).alias(f"{i}_double"),
                 F.count_if(present & ~is_ts).alias(f"{i}_timestamp")]
    wide = fields.agg(*aggs)
    entries = []
    for i, name in enumerate(TRIP_COLUMNS):
        kind = F.when(F.col(f"{i}_n") == 0, F.lit("string"))
        for t in ("int", "bigint", "double", "timestamp"):
            kind = kind.when(F.col(f"{i}_{t}") == 0, F.lit(t))
        entries.append(F.struct(F.lit(name).alias("column_name"), kind.otherwise(F.lit("string")).alias("inferred_type")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
