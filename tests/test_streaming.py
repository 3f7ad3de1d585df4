"""Streaming analyses over small hand-written micro-batches, and restarts from checkpoints.

The event messages below are made up for the test.
"""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from fleetlens.operators.events import decode_events
from fleetlens.streaming import analyses, jobs

FILES = [
    ['{"trip_id":1,"pickup_zone":"Queens","passenger_count":5,"trip_distance":20.0,"fare_amount":100.0,"tip_amount":2.0,"total_amount":101.0,"payment_type":"cash","timestamp":1704067200}',
     '{"trip_id":2,"pickup_zone":"Queens","passenger_count":6,"trip_distance":2.0,"fare_amount":10.0,"tip_amount":1.0,"total_amount":11.0,"payment_type":"cash","timestamp":1704067259}',
     '{"trip_id":3,"pickup_zone":"Bronx","passenger_count":1,"trip_distance":20.5,"fare_amount":40.0,"tip_amount":0.0,"total_amount":41.0,"payment_type":"dispute","timestamp":1704067260}',
     'not json'],
    ['{"trip_id":4,"pickup_zone":"Bronx","passenger_count":1,"trip_distance":3.0,"fare_amount":100.5,"tip_amount":0.0,"total_amount":102.0,"payment_type":"cash"}',
     '{"trip_id":5,"pickup_zone":"Bronx","passenger_count":2,"trip_distance":4.0,"fare_amount":16.0,"tip_amount":4.0,"total_amount":17.0,"payment_type":"credit_card","timestamp":1704067800}'],
    ['{"trip_id":5,"pickup_zone":"Bronx","passenger_count":"two","trip_distance":6.0,"fare_amount":20.0,"tip_amount":2.0,"total_amount":21.0,"payment_type":"credit_card","timestamp":1704067810}'],
    ['{"trip_id":6,"pickup_zone":"Queens","passenger_count":1,"trip_distance":2.0,"fare_amount":10.0,"tip_amount":0.0,"total_amount":11.0,"payment_type":"cash","timestamp":1704067220}'],
]

T0 = dt.datetime(2024, 1, 1, 0, 0)


def _m(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def write_files(folder: str, files: list[list[str]], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, lines in enumerate(files, start):
        path = f"{folder}/batch-{i}.txt"
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def events_stream(spark, folder):
    text = spark.readStream.option("maxFilesPerTrigger", 1).text(folder)
    return decode_events(text, keep=())


def run(spark, df, name, out, checkpoint, mode):
    q = jobs.start_to_parquet(df, name, out, checkpoint, mode, jobs.AVAILABLE_NOW)
    jobs.await_all([q], 120)
    return jobs.read_stored(spark, out, mode)


def collect(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_zone_stats_complete_and_watermarked_append(spark, scratch):
    src = f"{scratch}/in"
    write_files(src, FILES)
    full = run(spark, analyses.flatten_window(analyses.windowed_zone_stats(events_stream(spark, src))), "w1c",
               f"{scratch}/o1", f"{scratch}/c1", "complete")
    assert collect(full.drop("window_end"), ["window_start"]) == [
        (_m(0), "Queens", 3, 40.0, 8.0, 123.0, 4.0), (_m(1), "Bronx", 1, 40.0, 20.5, 41.0, 1.0),
        (_m(10), "Bronx", 2, 18.0, 5.0, 38.0, 2.0)]
    marked = analyses.flatten_window(analyses.windowed_zone_stats(events_stream(spark, src), watermark="2 minutes"))
    closed = run(spark, marked, "w1a", f"{scratch}/o2", f"{scratch}/c2", "append")
    assert collect(closed.drop("window_end"), ["window_start"]) == [
        (_m(0), "Queens", 2, 55.0, 11.0, 112.0, 5.5), (_m(1), "Bronx", 1, 40.0, 20.5, 41.0, 1.0)]


def split_topic(data_dir: str, folder: str, parts: int = 3) -> list[str]:
    """Writes the stored topic as several files, by offset position, to feed several micro-batches."""
    table = pq.read_table(f"{data_dir}/trip_messages.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(f"{folder}/part-{i}.parquet")
        pq.write_table(chunk, paths[-1] + ".tmp")
    return paths


def publish(paths: list[str], upto: int) -> None:
    for i, p in enumerate(paths[:upto]):
        if os.path.exists(p + ".tmp"):
            os.rename(p + ".tmp", p)
            os.utime(p, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def test_demand_sessions_merge_across_micro_batches(spark, scratch):
    # Made-up events of one zone: a session, a far one, then a late event that bridges them.
    def event(i, seconds):
        return (f'{{"trip_id":{i},"pickup_zone":"Queens","passenger_count":1,"trip_distance":1.0,'
                f'"fare_amount":5.0,"tip_amount":0.0,"total_amount":6.0,"payment_type":"cash","timestamp":{1704067200 + seconds}}}')
    src = f"{scratch}/in"
    write_files(src, [[event(1, 0), event(2, 300)], [event(3, 1400)], [event(4, 850)]])
    sessions = run(spark, analyses.demand_sessions(events_stream(spark, src)), "sessions", f"{scratch}/o",
                   f"{scratch}/c", "complete")
    assert collect(sessions, ["session_start"]) == [(T0, T0 + dt.timedelta(seconds=2000), "Queens", 4, 24.0)]
    write_files(f"{scratch}/in2", [[event(1, 0), event(2, 600)], [event(3, 1201)]])
    split = run(spark, analyses.demand_sessions(events_stream(spark, f"{scratch}/in2")), "sessions2",
                f"{scratch}/o2", f"{scratch}/c2", "complete")
    assert collect(split, ["session_start"]) == [(T0, _m(20), "Queens", 2, 12.0),
                                                 (T0 + dt.timedelta(seconds=1201), T0 + dt.timedelta(seconds=1801),
                                                  "Queens", 1, 6.0)]
