"""Stored stream results: the newest row per key or the newest whole result counts, also after a crash."""

import os
from fleetlens.sources.sinks import read_result, store_result

SCHEMA = "k int, v int, note string"


def test_the_last_whole_result_stays_readable(spark, scratch):
    path, store = f"{scratch}/r", store_result(f"{scratch}/r")

    def found():
        return sorted(tuple(r) for r in read_result(spark, path).collect())

    store(spark.createDataFrame([], SCHEMA), 0)
    assert found() == []
    store(spark.createDataFrame([(1, 1, "a")], SCHEMA), 1)
    store(spark.createDataFrame([(1, 2, "a"), (2, 2, "b")], SCHEMA), 2)
    assert found() == [(1, 2, "a"), (2, 2, "b")]
    os.remove(f"{path}/even/_SUCCESS")  # as if the second of these were still being written
    assert found() == [(1, 1, "a")]
    store_result(path)(spark.createDataFrame([(3, 3, "c")], SCHEMA), 0)  # numbers start again with a new checkpoint
    assert found() == [(3, 3, "c")]
