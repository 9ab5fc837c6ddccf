"""Stored layouts are used again, and lookups read only the files that can hold a value."""

from __future__ import annotations

import os

import pytest

from clicklake.jobs import layers
from clicklake.operators import layout, lookup
from clicklake.session import output_root

from .compare import assert_same
from .conftest import duck


@pytest.fixture
def table(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id % 400 AS user_id", "id AS product_id", "if(id % 2 = 0, 'view', NULL) AS event_type")
    folder = str(tmp_path / "table")
    layout.write_zordered(rows, folder, by=["event_type"], rows_per_file=100)
    return rows, folder


def test_only_files_with_the_value_in_range_are_read(spark, table, tmp_path):
    rows, folder = table
    before = sorted(os.listdir(folder))
    lookup.write_file_ranges(spark, folder, ["user_id", "product_id"], str(tmp_path / "ranges"))
    for column, value in (("user_id", 7), ("product_id", 3999), ("product_id", -1), ("user_id", None)):
        found = lookup.rows_with_value(spark, folder, str(tmp_path / "ranges"), rows.schema, column, value, ["event_type"])
        expected = rows.where(f"{column} = {value}") if value is not None else rows.limit(0)
        assert sorted(map(str, found.select(*rows.columns).collect())) == sorted(map(str, expected.collect()))
        files = {(r["files_read"], r["files_present"]) for r in found.collect()}
        if files:
            ((read, present),) = files
            stored = spark.read.parquet(folder).where(f"{column} = {value}")
            assert stored.select("_metadata.file_path").distinct().count() <= read < present / 2
    assert sorted(os.listdir(folder)) == before


def _files(folder: str) -> int:
    return sum(len(files) for _, _, files in os.walk(folder.removeprefix("file:")))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_user_and_product_lookup(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = layers.user_product_lookup(spark, path)
    assert_same(found.drop("files_read", "files_present"), duck(path), layers.LOOKUP_ROWS_SQL)
    stored = _files(output_root(spark))
    assert layers.user_product_lookup(spark, path).count() == found.count()
    layers.purchase_lookup_by_day(spark, path).count()
    assert _files(output_root(spark)) == stored
