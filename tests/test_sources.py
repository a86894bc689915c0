"""Folder scans, mixed file schemas, partition trees, object-store paths and sinks."""

import os

import pytest


def test_merge_job_resolves_its_root_once(spark, tmp_dir, monkeypatch):
    from gradewell.columns import MEASUREMENTS
    from gradewell.plans import jobs

    rows = spark.range(40).selectExpr("2024 + id % 2 as year", "'fr' as country", *[f"1.0 as {c}" for c in MEASUREMENTS])
    rows.repartition("year").write.partitionBy("year", "country").parquet(tmp_dir + "/tree")
    # No object store here: the resolved path stands in for one.
    monkeypatch.setattr(jobs, "locate", lambda spark, path, bucket, region: path.replace("s3://store", tmp_dir))
    assert jobs.merge_job(spark, "s3://store/tree", tmp_dir + "/merged").counts == {"files": 2, "rows": 40}
