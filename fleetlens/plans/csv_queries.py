"""Queries over exported trip CSV files given as text lines (``trip_export_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import cleaning
from fleetlens.operators.csv_lines import (
    HEADER, accepted_trips, infer_column_types, parse_export_lines, rejected_lines,
)
from fleetlens.plans import deliveries
from fleetlens.plans.batch_job import run_batch
from fleetlens.plans.sql_parts import VALID_SQL, ratio_sql
from fleetlens.schemas import CLEAN_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from fleetlens.session import scratch_dir
from fleetlens.sources.sinks import write_parquet
from fleetlens.sources.tables import read_trip_export_lines

# --- reference SQL ----------------------------------------------------------

_INT_RE = "[+-]?[0-9]+"
_DEC_RE = "([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)|NaN)"
_TS_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _typed_sql(x: str, dtype: str) -> str:
    if dtype in ("bigint", "int"):
        t = "BIGINT" if dtype == "bigint" else "INTEGER"
        return f"CASE WHEN regexp_full_match({x}, '{_INT_RE}') THEN TRY_CAST({x} AS {t}) END"
    if dtype == "timestamp":
        return f"CASE WHEN regexp_full_match({x}, '{_TS_RE}') THEN timezone('UTC', try_strptime({x}, '%Y-%m-%d %H:%M:%S')) END"
    if dtype == "double":
        return f"CASE WHEN regexp_full_match({x}, '{_DEC_RE}') THEN TRY_CAST({x} AS DOUBLE) END"
    return x


_FIELD_SQL = ("list_transform(regexp_extract_all(',' || t, ',(\"[^\"]*\"|[^,]*)', 1), lambda x: "
              "nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
              "THEN substr(x, 2, length(x) - 2) ELSE x END, ''))")

_LINES_CTE = f"""l AS (SELECT file_name, line_number, line,
                  regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS t FROM trip_export_lines),
s AS (SELECT *, {_FIELD_SQL} AS f FROM l WHERE t <> '' AND t <> '{HEADER}')"""


def _parsed_cte() -> str:
    typed = ", ".join(f"{_typed_sql(f'f[{i + 1}]', TRIP_SCHEMA[c].dataType.simpleString())} AS {c}"
                      for i, c in enumerate(TRIP_COLUMNS))
    ok = " AND ".join(f"(f[{i + 1}] IS NULL OR {c} IS NOT NULL)" for i, c in enumerate(TRIP_COLUMNS))
    return (f"{_LINES_CTE},\ntyped AS (SELECT file_name, line_number, line, f, len(f) AS n, {typed} FROM s),\n"
            f"parsed AS (SELECT *, CASE WHEN n <> 12 THEN 'field_count' WHEN NOT ({ok}) THEN 'bad_value' "
            f"ELSE 'accepted' END AS status FROM typed)")


PARSED_CTE = _parsed_cte()

CSV_TRIP_INGEST_SQL = f"WITH {PARSED_CTE} SELECT file_name, line_number, {', '.join(TRIP_COLUMNS)} FROM parsed WHERE status = 'accepted'"
CSV_REJECTED_LINES_SQL = f"WITH {PARSED_CTE} SELECT file_name, line_number, line, status AS reason FROM parsed WHERE status <> 'accepted'"


def _inference_sql() -> str:
    parts = []
    for i, c in enumerate(TRIP_COLUMNS):
        x = f"f[{i + 1}]"
        bad = {
            "int": f"NOT (regexp_full_match({x}, '{_INT_RE}') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)",
            "bigint": f"NOT (regexp_full_match({x}, '{_INT_RE}') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)",
            "double": f"NOT (regexp_full_match({x}, '{_DEC_RE}') AND TRY_CAST({x} AS DOUBLE) IS NOT NULL)",
            "timestamp": (f"NOT ((regexp_full_match({x}, '{_TS_RE}') AND try_strptime({x}, '%Y-%m-%d %H:%M:%S') IS NOT NULL) "
                          f"OR (regexp_full_match({x}, '{_ISO_RE}') AND try_strptime({x}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL))"),
        }
        cases = " ".join(f"WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {cond}) = 0 THEN '{t}'" for t, cond in bad.items())
        parts.append(f"SELECT '{c}' AS column_name, CASE WHEN count({x}) = 0 THEN 'string' {cases} ELSE 'string' END "
                     f"AS inferred_type FROM s WHERE len(f) = 12")
    return f"WITH {_LINES_CTE} " + " UNION ALL ".join(parts)


CSV_SCHEMA_INFERENCE_SQL = _inference_sql()

CSV_BATCH_JOB_SQL = f"""WITH {PARSED_CTE},
a AS (SELECT {', '.join(TRIP_COLUMNS)} FROM parsed WHERE status = 'accepted')
SELECT (SELECT count(*) FROM a) AS original_records,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM a WHERE {VALID_SQL})) AS clean_records,
       (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT * FROM a WHERE {VALID_SQL})) AS removed_records"""


# --- queries ----------------------------------------------------------------

def csv_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines as typed trips (file_name, line_number, 12 columns), stored as Parquet and read back.

    Rejected lines are stored beside them with their reason.
    """
    root = scratch_dir(spark, "csv_trip_ingest")
    parsed = parse_export_lines(read_trip_export_lines(spark, data_dir))
    write_parquet(parsed, f"{root}/parsed")
    stored = spark.read.parquet(f"{root}/parsed")
    write_parquet(accepted_trips(stored), f"{root}/accepted")
    write_parquet(rejected_lines(stored), f"{root}/rejected")
    return spark.read.parquet(f"{root}/accepted")


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become typed trips, with the reason."""
    return rejected_lines(parse_export_lines(read_trip_export_lines(spark, data_dir)))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a value-based inference gives each exported column."""
    return infer_column_types(read_trip_export_lines(spark, data_dir))


def csv_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job from exported CSV lines: ingest with the declared schema, then clean, report, store."""
    root = scratch_dir(spark, "csv_batch_job")
    parsed = parse_export_lines(read_trip_export_lines(spark, data_dir))
    write_parquet(parsed, f"{root}/parsed")
    stored = spark.read.parquet(f"{root}/parsed")
    write_parquet(accepted_trips(stored), f"{root}/accepted")
    write_parquet(rejected_lines(stored), f"{root}/rejected")
    trips = spark.read.parquet(f"{root}/accepted").select(*TRIP_COLUMNS)
    return run_batch(trips, f"{root}/output")


APPEND_CLEAN_TRIPS_SQL = f"""WITH {PARSED_CTE},
a AS (SELECT {', '.join(TRIP_COLUMNS)} FROM parsed WHERE status = 'accepted'),
clean_base AS (SELECT DISTINCT * FROM a WHERE {VALID_SQL})
SELECT *, (epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60::DOUBLE AS trip_duration_minutes,
       {ratio_sql('fare_amount', 'trip_distance', 1)} AS fare_per_mile,
       {ratio_sql('tip_amount', 'fare_amount', 100)} AS tip_percentage FROM clean_base"""


def append_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all exported files into a lasting clean table, delivers them again, and returns the table."""
    table = f"{scratch_dir(spark, 'append_clean_trips')}/table"
    lines = read_trip_export_lines(spark, data_dir)
    deliveries.load_deliveries(spark, lines, table)
    deliveries.load_deliveries(spark, lines, table)
    return deliveries.read_clean_table(spark, table)
