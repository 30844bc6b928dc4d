"""CSV round trips, zones, the run recorder and run-log reports."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from supportlake.schemas import EXPORT_SCHEMA
from supportlake.sources import csv_files, zones


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # made-up export rows with awkward quoting, white space and nulls
    rows = [
        ("007", "NA", True, "", 'say "hi",\n  "bye"  ', None),
        ("N/A", None, None, None, "tab\there\r\nnext é😀", 5),
        ("1e3", " padded ", False, "x", "", -7),
        ("1e3", " padded ", False, "x", "", -7),
    ]
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    csv_files.write_csv(df, f"{scratch}/csv")
    back = csv_files.read_csv(spark, f"{scratch}/csv", EXPORT_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_tree_scan_fails_without_csv(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/tree/a/b")
    with pytest.raises(FileNotFoundError):
        csv_files.scan_csv_tree(spark, f"{scratch}/tree", EXPORT_SCHEMA)


def test_tree_scan_reads_nested_csv_only(spark, scratch):
    df = spark.createDataFrame([("1", "a", True, "t", "x", None)], EXPORT_SCHEMA)
    csv_files.write_csv(df, f"{scratch}/tree/a/b")
    csv_files.write_csv(df, f"{scratch}/tree/c")
    df.write.json(f"{scratch}/tree/j")
    out = csv_files.scan_csv_tree(spark, f"{scratch}/tree", EXPORT_SCHEMA).collect()
    assert len(out) == 2 and all(r.file_path.endswith(".csv") for r in out)


def test_zone_versions(spark, scratch):
    z = f"{scratch}/zone"
    assert zones.read_version(spark, z) is None
    zones.write_version(spark.range(2), z, 1)
    zones.write_version(spark.range(5), z, 2)
    assert zones.committed_versions(spark, z) == [1, 2]
    assert zones.read_version(spark, z).count() == 5
    empty = zones.create_empty_zone(spark.range(3), f"{scratch}/empty")
    assert empty.count() == 0 and empty.columns == ["id"]


def _clock():
    times = itertools.count()
    return lambda: dt.datetime(2026, 1, 1, 0, 0, next(times), tzinfo=dt.timezone.utc)
