"""Fragments of the reference SQL (DuckDB) used to state query results.

Money in the tables is whole cents, so exact means, sums and ratios are stated
in integer cents: half-up rounding of ``c / n`` to cents is
``sign(c) * (2|c| + n) // (2n) / 100``.
"""

NAN_SQL = "CAST('NaN' AS DOUBLE)"


def cents(x: str) -> str:
    return f"CAST(round(CASE WHEN isfinite({x}) THEN {x} ELSE 0 END * 100) AS HUGEINT)"


def exact_mean_sql(x: str) -> str:
    c, n = f"sum({cents(x)})", f"count({x})"
    return (f"CASE WHEN bool_or(isnan({x})) THEN {NAN_SQL} WHEN {n} = 0 THEN NULL "
            f"ELSE sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) / 100::DOUBLE END")


def exact_sum_sql(x: str) -> str:
    return (f"CASE WHEN bool_or(isnan({x})) THEN {NAN_SQL} WHEN count({x}) = 0 THEN NULL "
            f"ELSE sum({cents(x)}) / 100::DOUBLE END")


def ratio_sql(num: str, den: str, scale: int) -> str:
    """round_half_up(scale * num / den, 2) on the exact cent values."""
    a, b = cents(num), cents(den)
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL "
            f"WHEN isnan({num}) OR isnan({den}) THEN {NAN_SQL} WHEN {b} = 0 THEN NULL "
            f"ELSE sign({a}) * sign({b}) * ((2 * {scale} * 100 * abs({a}) + abs({b})) // (2 * abs({b}))) / 100::DOUBLE END")


# NaN is greater than every number.  The explicit isnan() terms keep that true
# even where a Parquet scan evaluates a pushed-down comparison itself.
VALID_SQL = ("passenger_count > 0 AND (trip_distance > 0 OR isnan(trip_distance)) AND fare_amount > 0 "
             "AND fare_amount < 500 AND (total_amount > 0 OR isnan(total_amount))")

DURATION_SQL = "(epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60::DOUBLE"

CLEAN_CTE = f"""clean_base AS (SELECT DISTINCT * FROM trip_records WHERE {VALID_SQL}),
clean AS (
  SELECT *, {DURATION_SQL} AS trip_duration_minutes,
         {ratio_sql('fare_amount', 'trip_distance', 1)} AS fare_per_mile,
         {ratio_sql('tip_amount', 'fare_amount', 100)} AS tip_percentage
  FROM clean_base)"""

TRIP_COLUMNS_SQL = ("trip_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone, passenger_count, "
                    "trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, payment_type")


def label_sql(x: str) -> str:
    """Normalized spelling of a label: NFC form, single blanks, lower case."""
    return f"lower(regexp_replace(regexp_replace(nfc_normalize({x}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"
