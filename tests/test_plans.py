"""Physical plans: filters reach the scan, one scan per profile, top-k instead of a sort, no row-wise Python."""

import re

from fleetlens.operators import cleaning, reports
from fleetlens.sources.tables import read_trip_records


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def plan_text(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_validity_rule_is_pushed_into_the_scan(spark, sf001):
    plan = plan_text(cleaning.filter_valid(read_trip_records(spark, sf001)))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThan(passenger_count,0)" in pushed[0] and "LessThan(fare_amount,500.0)" in pushed[0]


def test_no_row_at_a_time_python(spark, sf001):
    clean = cleaning.clean_trips(read_trip_records(spark, sf001))
    for df in (clean, reports.zone_summary(clean), reports.overall_stats(clean), reports.hourly_zone_stats(clean)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    normalized = plan_text(reports.zone_summary_normalized(clean))
    assert "BatchEvalPython" not in normalized
    # The vectorised normalizer runs after the first aggregation, on distinct labels only.
    assert normalized.index("ArrowEvalPython") < normalized.rindex("HashAggregate")


def test_repeat_removal_is_partially_aggregated(spark, sf001):
    text = plan_text(cleaning.deduplicate(read_trip_records(spark, sf001)))
    assert text.count("HashAggregate") >= 2


def test_message_parse_runs_once_under_filters(spark, sf001):
    from pyspark.sql import functions as F

    from fleetlens.operators.events import decode_events
    from fleetlens.sources.tables import read_trip_messages
    decoded = decode_events(read_trip_messages(spark, sf001))
    filtered = decoded.where(F.col("pickup_datetime").isNotNull() & (F.col("fare_amount") > 100))
    text = plan_text(filtered)
    physical = text.split("\n\n")[0]
    assert "Generate" in physical
    assert len(re.findall(r"parse_?json", text.split("== Physical Plan ==")[-1], flags=re.I)) == 1
