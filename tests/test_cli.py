"""The command line runs the batch job, a query and the streaming job."""

import os

from fleetlens.__main__ import main
from fleetlens.sources.sinks import read_result


def test_cli_batch_query_and_stream(spark, sf001, scratch, capsys):
    assert main(["batch", "--trips", f"{sf001}/trip_records.parquet", "--out", f"{scratch}/batch"]) == 0
    assert "original_records" in capsys.readouterr().out
    assert os.path.isdir(f"{scratch}/batch/clean_data") and os.path.isdir(f"{scratch}/batch/popular_routes")
    assert main(["query", "zone_report", "--data", sf001, "--rows", "3"]) == 0
    assert "pickup_zone" in capsys.readouterr().out
    assert main(["stream", "--files", sf001, "--pattern", "trip_messages.parquet", "--out", f"{scratch}/stream",
                 "--checkpoint", f"{scratch}/cp", "--analyses", "zone_statistics", "anomalies", "--available-now"]) == 0
    rows = read_result(spark, f"{scratch}/stream/zone_statistics").count()
    assert rows > 0 and spark.read.parquet(f"{scratch}/stream/undecodable_messages").count() > 0
