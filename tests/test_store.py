"""Run logs and upserts into partitioned tables."""

from __future__ import annotations

import os

from airscore.sources.store import RunLog, upsert


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    path, schema = os.path.join(scratch, "t"), "part int, k string, v int"

    def rows():
        return sorted((r.part, r.k or "", r.v) for r in spark.read.parquet(path).collect())

    def files(part):
        return sorted(os.listdir(os.path.join(path, f"part={part}")))

    upsert(spark.createDataFrame([(1, "a", 10), (1, None, 11), (2, "c", 20)], schema), path, "part", ["k"])
    before = files(1)
    for _ in range(2):
        upsert(spark.createDataFrame([(2, "c", 21), (2, "d", 22)], schema), path, "part", ["k"])
        assert rows() == [(1, "", 11), (1, "a", 10), (2, "c", 21), (2, "d", 22)]
    assert files(1) == before
    upsert(spark.createDataFrame([(1, None, 12)], schema), path, "part", ["k"])
    assert rows() == [(1, "", 12), (1, "a", 10), (2, "c", 21), (2, "d", 22)]
    upsert(spark.createDataFrame([], schema), path, "part", ["k"])
    assert len(rows()) == 4


def test_run_log_reads_only_committed_runs(spark, scratch):
    log = RunLog(spark, os.path.join(scratch, "log"))
    rows = spark.createDataFrame([("x", 1)], "name string, n int")
    log.write("rows", "r1", rows)
    log.write("rows", "r2", rows)
    log.commit("r2", spark.createDataFrame([("f",)], "file_name string"))
    got = log.read("rows", rows.schema).collect()
    assert [tuple(r) for r in got] == [("x", 1)]
    assert [r.run_id for r in log.committed("file_name string").collect()] == ["r2"]
