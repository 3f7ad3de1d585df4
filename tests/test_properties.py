"""Laws of the operators: idempotence, conservation, determinism, round trips, error bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from fleetlens.operators import cleaning, events, graph, learning, reports, statistics, synth
from fleetlens.operators.csv_lines import HEADER, accepted_trips, parse_export_lines, rejected_lines
from fleetlens.plans import deliveries, trip_jobs
from fleetlens.schemas import CLEAN_COLUMNS, TRIP_COLUMNS
from fleetlens.sources import sinks
from fleetlens.sources.tables import read_trip_export_lines, read_trip_messages, read_trip_records
from tests.fixtures import boundary_trips, trips_from


def _sorted(df):
    nan_free = (tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect())
    return sorted(nan_free, key=repr)


def test_cleaning_is_idempotent_and_conserves_rows(spark, sf001):
    raw = read_trip_records(spark, sf001)
    clean = cleaning.clean_trips(raw)
    again = cleaning.clean_trips(clean.select(*TRIP_COLUMNS))
    assert again.count() == clean.count()
    s = cleaning.cleaning_summary(raw).first()
    assert s.original_records == raw.count() == s.clean_records + s.removed_records
    assert s.clean_records == clean.count()


def test_same_rows_under_any_partitioning(spark, sf001):
    raw = read_trip_records(spark, sf001)
    a = reports.zone_summary(cleaning.clean_trips(raw))
    b = reports.zone_summary(cleaning.clean_trips(raw.repartition(13, "payment_type")))
    assert _sorted(a) == _sorted(b)
    d1 = synth.inject_defects(raw).groupBy("defect").count()
    d2 = synth.inject_defects(raw.repartition(7)).groupBy("defect").count()
    assert _sorted(d1) == _sorted(d2)


def test_fare_bands_sum_to_total(spark, sf001):
    row = reports.fare_distribution(cleaning.clean_trips(read_trip_records(spark, sf001))).first()
    assert row.total == row.under_10 + row.fare_10_20 + row.fare_20_30 + row.fare_30_50 + row.over_50


def test_defect_shares_at_scale(spark, data_root):
    raw = read_trip_records(spark, f"{data_root}/sf0.1")
    out = synth.inject_defects(raw, rate=0.05, seed=42)
    n = out.count()
    assert n == raw.count() and n >= 100_000
    shares = {r.defect: r["count"] / n for r in out.groupBy("defect").count().collect()}
    for name, expected in (("zero_passengers", 0.015), ("zero_distance", 0.0105), ("negative_fare", 0.00735)):
        assert abs(shares[name] - expected) <= 0.002, (name, shares[name])
    changed = out.join(raw.withColumn("__orig_fare", F.col("fare_amount")).select("trip_id", "__orig_fare"), "trip_id")
    assert changed.where((F.col("defect") == "negative_fare") & (F.col("fare_amount") != -5.0)).count() == 0


def test_publish_then_decode_round_trip(spark):
    raw = boundary_trips(spark)
    encoded = events.encode_events(raw.withColumn("__k", F.monotonically_increasing_id()))
    decoded = events.decode_events(encoded.withColumn("value", F.col("value").cast("binary")), keep=())
    # JSON has no NaN: a NaN amount is written as text and decodes as missing.
    def amount(c):
        return F.when(~F.isnan(c), F.col(c)).alias(c)

    want = raw.select("trip_id", "pickup_zone", "dropoff_zone", "passenger_count", amount("trip_distance"),
                      amount("fare_amount"), amount("tip_amount"), amount("total_amount"),
                      F.regexp_replace(F.lower("payment_type"), " ", "_").alias("payment_type"),
                      F.unix_seconds("pickup_datetime").alias("timestamp"))
    got = decoded.select(*want.columns)
    assert _sorted(got) == _sorted(want)


def test_decoding_is_lenient_per_field(spark):
    # Made-up messages with one fault each.
    msgs = ['{"trip_id": 7, "passenger_count": "3", "fare_amount": 12, "pickup_zone": 5, "timestamp": 1704067200, "x": 1}',
            '{"trip_id": 8, "timestamp": 1704067200000}', '[1, 2]', '{"trip_id": 9,', None]
    df = spark.createDataFrame([(m.encode() if m else None,) for m in msgs], "value binary")
    rows = events.decode_events(df, keep=()).collect()
    assert (rows[0].trip_id, rows[0].passenger_count, rows[0].fare_amount, rows[0].pickup_zone) == (7, None, 12.0, None)
    assert rows[0].pickup_datetime is not None and rows[1].timestamp == 1704067200000
    assert rows[1].pickup_datetime is None
    assert all(r.trip_id is None for r in rows[2:])
    reasons = [r.reason for r in events.undecodable_messages(
        df.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())).collect()]
    assert reasons == ["bad_field", "not_json", "not_json", "empty"]


def test_csv_lines_round_trip_and_law(spark, sf001):
    trips = cleaning.deduplicate(read_trip_records(spark, sf001)).where(
        F.col("pickup_zone").isNotNull() & ~F.col("pickup_zone").contains(",") & ~F.col("pickup_zone").contains('"')
        & ~F.col("payment_type").contains(",") & ~F.col("payment_type").contains('"')).limit(300)
    def fmt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    def ts(c):
        return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(""))

    line = F.concat_ws(",", *[ts(c) if c.endswith("datetime") else fmt(c) for c in TRIP_COLUMNS])
    lines = trips.select(F.lit("f.csv").alias("file_name"), F.monotonically_increasing_id().alias("line_number"),
                         line.alias("line"))
    header = spark.createDataFrame([("f.csv", -1, HEADER)], "file_name string, line_number long, line string")
    parsed = parse_export_lines(lines.unionByName(header))
    back = accepted_trips(parsed).select(*TRIP_COLUMNS)
    assert _sorted(back.where(~F.isnan("fare_amount") & ~F.isnan("trip_distance"))) == \
        _sorted(trips.where(~F.isnan("fare_amount") & ~F.isnan("trip_distance")))
    all_lines = read_trip_export_lines(spark, sf001)
    p = parse_export_lines(all_lines)
    skipped = all_lines.count() - p.count()
    assert accepted_trips(p).count() + rejected_lines(p).count() + skipped == all_lines.count()


def test_deliveries_in_any_order_equal_cleaning_all(spark, sf001, scratch):
    lines = read_trip_export_lines(spark, sf001).withColumn("file_name", F.concat(F.lit("f"), F.col("line_number") % 5))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    table = f"{scratch}/table"
    late = lines.where(F.col("file_name").isin(files[:2]))
    assert deliveries.load_deliveries(spark, lines.where(~F.col("file_name").isin(files[:2])), table) == len(files) - 2
    assert deliveries.load_deliveries(spark, late, table) == 2
    assert deliveries.load_deliveries(spark, lines, table) == 0
    stored = deliveries.read_clean_table(spark, table)
    assert stored.columns == CLEAN_COLUMNS
    expected = cleaning.clean_trips(accepted_trips(parse_export_lines(lines)).select(*TRIP_COLUMNS))
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).count() == 0


def test_first_delivery_without_a_valid_trip(spark, scratch):
    # Made-up lines: a header alone, then a file with one good trip.
    good = "7,2025-09-01 10:00:00,2025-09-01 10:10:00,A,,1,2.0,9.5,0,0,10.5,Cash"
    lines = spark.createDataFrame([("a", 1, HEADER), ("b", 1, HEADER), ("b", 2, good)], "file_name string, line_number long, line string")
    assert deliveries.load_deliveries(spark, lines.where("file_name = 'a'"), f"{scratch}/t") == 1
    assert deliveries.read_clean_table(spark, f"{scratch}/t").count() == 0
    assert deliveries.load_deliveries(spark, lines, f"{scratch}/t") == 1
    assert [r.trip_id for r in deliveries.read_clean_table(spark, f"{scratch}/t").collect()] == [7]


def test_line_ends_and_marks_of_csv_lines(spark):
    # Made-up lines: a byte-order mark, a quoted comma, one and two carriage returns, too few fields, a bad value.
    trip = "1,2025-09-01 10:00:00,2025-09-01 10:10:00,{},B,1,2.0,9.5,0,0,10.5,{}"
    texts = ["\ufeff" + HEADER, trip.format('"A, north"', "Cash"), trip.format("A", "Cash\r"), trip.format("A", "Cash\r\r"),
             trip.format("A", "Cash").rsplit(",", 1)[0], trip.format("A", "Cash").replace("9.5", "9.5x")]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_number long, line string")
    parsed = parse_export_lines(lines)
    assert {r.line_number: (r.pickup_zone, r.payment_type) for r in accepted_trips(parsed).collect()} == {
        1: ("A, north", "Cash"), 2: ("A", "Cash"), 3: ("A", "Cash\r")}
    assert {r.line_number: r.reason for r in rejected_lines(parsed).collect()} == {4: "field_count", 5: "bad_value"}


def test_clusters_separate_morning_from_evening_zones(spark):
    # Made-up trips: three morning and three evening zones, and labels with a single trip at odd hours.
    zones = [(f"m{i}", 8) for i in range(3)] * 500 + [(f"e{i}", 19) for i in range(3)] * 500 + [(f"typo {i}", i) for i in range(20)]
    trips = spark.createDataFrame(zones, "pickup_zone string, hour int").selectExpr(
        "pickup_zone", "timestamp_seconds(1756684800 + hour * 3600) AS pickup_datetime")
    found = {r.pickup_zone: r.cluster for r in learning.demand_clusters(trips, k=2).collect()}
    assert len({found[f"m{i}"] for i in range(3)}) == len({found[f"e{i}"] for i in range(3)}) == 1
    assert found["m0"] != found["e0"]


def test_reports_keep_empty_text_apart_from_null(spark, scratch):
    rows = spark.createDataFrame([("", 1), (None, 2), (" a,", None)], "zone string, n int")
    sinks.write_report_csv(rows, f"{scratch}/report")
    assert set(sinks.read_report_csv(spark, f"{scratch}/report", rows.schema).collect()) == set(rows.collect())


def test_json_object_must_stand_alone(spark):
    # Made-up messages; only the first and last hold exactly one object.
    texts = ['{"trip_id": 1}', '{"trip_id": 1} junk}', '{"trip_id": 1} {"trip_id": 2}', '{"trip_id": 1},{"trip_id": 2}', '[{"trip_id": 1}]',
             '{"trip_id": 1', '{}', ' {"trip_id": 5}\n']
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "offset long, value binary").withColumn("partition", F.lit(0))
    decoded = {r.offset: r.trip_id for r in events.decode_events(df).collect()}
    assert decoded == {0: 1, 1: None, 2: None, 3: None, 4: None, 5: None, 6: None, 7: 5}
    assert sorted(r.offset for r in events.undecodable_messages(df).collect() if r.reason == "not_json") == [1, 2, 3, 4, 5]


def test_by_day_rerun_replaces_only_its_dates(spark, sf001, scratch):
    clean = cleaning.clean_trips(read_trip_records(spark, sf001))
    path = f"{scratch}/by_day"
    trip_jobs.store_clean_by_day(clean, path)
    day = clean.where(F.to_date("pickup_datetime") == F.lit("2025-09-10").cast("date"))
    trip_jobs.store_clean_by_day(day.limit(5), path)
    stored = spark.read.parquet(path)
    assert stored.where("pickup_date = DATE'2025-09-10'").count() == 5
    assert stored.where("pickup_date <> DATE'2025-09-10' OR pickup_date IS NULL").count() == clean.count() - day.count()


def test_pagerank_matches_dense_power_iteration(spark):
    # A made-up route graph with one zone that has no outgoing trips.
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.zone: r.rank for r in graph.pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = r[out == 0].sum()
        flow = np.array([sum(r[i] * w[i, j] / out[i] for i in range(n) if out[i] > 0) for j in range(n)])
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-12:
            r = new
            break
        r = new
    for z in nodes:
        assert abs(got[z] - r[idx[z]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_late_events_match_brute_force(spark, sf001):
    from fleetlens.operators.lateness import late_events
    msgs = read_trip_messages(spark, sf001).withColumnRenamed("timestamp", "record_timestamp")
    decoded = events.decode_events(msgs, keep=("partition", "offset", "record_timestamp"))
    got = {(r.partition, r.offset): r.lateness_seconds for r in late_events(decoded, 600, buckets=5).collect()}
    rows = sorted((r for r in decoded.collect()
                   if r.pickup_datetime is not None and r.pickup_datetime <= r.record_timestamp),
                  key=lambda r: (r.record_timestamp, r.partition, r.offset))
    want, best = {}, None
    for r in rows:
        if best is not None and (best - r.pickup_datetime).total_seconds() > 600:
            want[(r.partition, r.offset)] = int((best - r.pickup_datetime).total_seconds())
        best = r.pickup_datetime if best is None else max(best, r.pickup_datetime)
    assert got == want and len(want) > 0


def test_fare_model_quality_on_held_out_rows(spark, sf001):
    clean = cleaning.clean_trips(read_trip_records(spark, sf001))
    train, test = clean.randomSplit([0.8, 0.2], seed=7)
    scored = learning.score_fares(learning.train_fare_model(train), test)
    sane = scored.where((F.col("trip_distance") <= 100) & (F.col("trip_duration_minutes") > 0)
                        & (F.col("trip_duration_minutes") <= 300))
    r = sane.agg(F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount"))), F.avg("fare_amount")).first()
    assert r[0] <= 0.15 * r[1]
    assert scored.count() == test.count()


def test_outliers_match_brute_force(spark):
    # Made-up trips of one zone with a single far-off fare.
    rows = [(i, "2024-01-01 08:00:00", "2024-01-01 08:10:00", "A", "B", 1, 2.0, float(f), 0.0, 0.0, float(f) + 1, "Cash")
            for i, f in enumerate([10, 11, 12, 12, 13, 14, 90, 10.5, 11.5])]
    clean = cleaning.clean_trips(trips_from(spark, rows))
    got = {r.trip_id for r in statistics.zone_fare_outliers(clean, k=5.0).collect()}
    fares = sorted(float(f) for f in [10, 11, 12, 12, 13, 14, 90, 10.5, 11.5])
    med = float(np.median(fares))
    mad = float(np.median([abs(f - med) for f in fares]))
    want = {r[0] for r in rows if abs((r[7] - med) / mad) > 5}
    assert got == want == {6}


def test_csv_file_reader_declared_and_inferred(spark, scratch):
    from fleetlens.sources.tables import read_trips_csv
    trips = boundary_trips(spark).where(F.col("trip_id").isNotNull() & ~F.isnan("fare_amount"))
    text = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    trips.write.options(timestampFormat="yyyy-MM-dd HH:mm:ss", **text).csv(f"{scratch}/csv")
    declared = read_trips_csv(spark, f"{scratch}/csv")
    assert declared.schema == trips.schema
    assert _sorted(declared) == _sorted(trips)
    inferred = read_trips_csv(spark, f"{scratch}/csv", infer=True)
    assert dict(inferred.dtypes)["fare_amount"] == "double" and dict(inferred.dtypes)["trip_id"] == "int"


def test_topic_range_reads_exactly_the_offsets(spark, sf001):
    from fleetlens.plans import message_queries
    from tests.oracle import duck_rows
    records = read_trip_messages(spark, sf001)
    starting, ending = message_queries.topic_offsets(records)
    assert message_queries.read_topic_range(records, starting, ending).count() == records.count()
    part = {p: o + 100 for p, o in starting.items()}
    got = message_queries.read_topic_range(records, part, {0: starting[0] + 150}).groupBy("partition").count()
    want = duck_rows(
        'SELECT partition, count(*) AS n FROM trip_messages m WHERE "offset" >= '
        '(SELECT min("offset") FROM trip_messages t WHERE t.partition = m.partition) + 100 '
        f'AND (partition <> 0 OR "offset" < {starting[0] + 150}) GROUP BY partition', sf001)
    assert sorted(tuple(r) for r in got.collect()) == sorted((int(a), int(b)) for a, b in want.itertuples(index=False))
    assert message_queries.kafka_offsets_json("taxi_trips", {1: 5, 0: 3}) == '{"taxi_trips": {"0": 3, "1": 5}}'


def test_batch_job_on_its_own_clean_table_removes_nothing(spark, sf001, scratch):
    from fleetlens.plans.batch_job import CLEAN_DATA, run_batch
    first = run_batch(read_trip_records(spark, sf001), f"{scratch}/first").first()
    assert first.removed_records >= 0 and first.original_records == first.clean_records + first.removed_records
    clean = spark.read.parquet(f"{scratch}/first/{CLEAN_DATA}").select(*TRIP_COLUMNS)
    second = run_batch(clean, f"{scratch}/second").first()
    assert (second.original_records, second.removed_records) == (first.clean_records, 0)
    for name in ("zone_analysis", "payment_analysis", "popular_routes"):
        assert spark.read.option("header", "true").csv(f"{scratch}/first/{name}").count() > 0


def test_field_faults_and_missing_event_time(spark):
    # Made-up messages: a clean one, one with a null tip and an extra field, one with text where
    # numbers belong and no timestamp, one with a float id, and one that is not an object.
    msgs = ['{"trip_id": 1, "pickup_zone": "A", "dropoff_zone": "B", "passenger_count": 1, "trip_distance": 1,'
            ' "fare_amount": 5.5, "tip_amount": 0, "total_amount": 6.5, "payment_type": "cash", "timestamp": 10}',
            '{"trip_id": 2, "tip_amount": null, "note": "x", "timestamp": 11}',
            '{"trip_id": 3, "passenger_count": "3", "fare_amount": "5"}',
            '{"trip_id": 4.0, "timestamp": 12}',
            '[]']
    df = spark.createDataFrame([(i, m.encode()) for i, m in enumerate(msgs)], "offset long, value binary") \
        .withColumn("partition", F.lit(0))
    faults = {r.field: (r.missing, r.null_value, r.wrong_kind, r.extra_field_objects)
              for r in events.event_field_faults(df).collect()}
    assert len(faults) == 10
    assert faults["tip_amount"] == (2, 1, 0, 1)
    assert faults["passenger_count"] == (2, 0, 1, 1)
    assert faults["fare_amount"] == (2, 0, 1, 1)
    assert faults["trip_id"] == (0, 0, 1, 1)
    assert faults["timestamp"] == (1, 0, 0, 1)
    reasons = {r.offset: r.reason for r in events.undecodable_messages(df).collect()}
    assert reasons == {2: "no_event_time", 3: "bad_field", 4: "not_json"}
