"""Jobs that store results: round trips, replacement of only their own output, reruns and merges."""

import os

import pytest

from shufflelens.plans import  legacy


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_legacy_quarantine_writes_accepted_per_kind(spark, folder, workdir):
    out = os.path.join(workdir, "lq")
    rejected = legacy.quarantine_legacy_exports_job(spark, folder, out)
    accepted = sum(spark.read.parquet(os.path.join(out, "accepted", k)).count() for k in os.listdir(
        os.path.join(out, "accepted")))
    total = spark.read.parquet(os.path.join(folder, "legacy_exports.parquet")).count()
    assert accepted + rejected.count() == total
