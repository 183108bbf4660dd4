"""Machines read from archive names; the archives here are made up, some of them damaged."""

import os

from shufflelens.sources.archive_names import discover_archive_machines


def test_machines_of_damaged_and_empty_archives(spark, workdir):
    for path, content in {"app_1/hn1_45454": b"no archive", "app_1/hn1_8041": b"", "app_1/edge_hn2_45454": b"\x00" * 100,
                          "app_1/plain": b"x", "app_2/hn1_45454": b"", "app_2/hn 3 é%20_1": b""}.items():
        os.makedirs(os.path.join(workdir, "in", os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(workdir, "in", path), "wb") as file:
            file.write(content)
    root, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    first = [("app_1", "edge_hn2"), ("app_1", "hn1"), ("app_1", "plain")]
    assert sorted(tuple(r) for r in discover_archive_machines(spark, root).collect()) == [*first, ("app_2", "hn 3 é%20"), ("app_2", "hn1")]
    assert sorted(tuple(r) for r in discover_archive_machines(spark, root, "app_1", out).collect()) == first
    assert discover_archive_machines(spark, root, "app_9").collect() == []
    assert sorted(tuple(r) for r in discover_archive_machines(spark, root, "app_2", out).collect()) == [("app_2", "hn 3 é%20"), ("app_2", "hn1")]
