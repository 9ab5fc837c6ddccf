"""CSV ingest with the declared schema, sinks, and the pluggable text scorer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from clicklake.plans import text
from clicklake.schema import EVENT_SCHEMA
from clicklake.sources import sinks, tables

# A made-up monthly event file in the shop's CSV layout.
CSV = """event_time,event_type,product_id,category_code,brand,price,user_id,user_session,received_at
2019-11-01 09:00:00 UTC,view,10,tech.phone,acme,100.00,1,s1,2019-11-01 09:00:05 UTC
2019-11-01 09:05:00 UTC,purchase,10,tech.phone,acme,100.00,1,s1,2019-11-01 09:05:02 UTC
2019-11-02 12:00:00 UTC,purchase,30,,bolt,50.00,,s4,2019-11-02 12:00:09 UTC
"""


@pytest.fixture()
def csv_path():
    folder = tempfile.mkdtemp(prefix="clicklake-csv-")
    path = os.path.join(folder, "events.csv")
    with open(path, "w") as fh:
        fh.write(CSV)
    return path


def test_read_events_csv_with_declared_schema(spark, csv_path):
    df = tables.read_events(spark, csv_path, fmt="csv")
    assert df.schema == EVENT_SCHEMA
    rows = df.orderBy("event_time").collect()
    assert len(rows) == 3
    first = rows[0]
    assert first["event_time"].replace(tzinfo=dt.timezone.utc) == dt.datetime(2019, 11, 1, 9, tzinfo=dt.timezone.utc)
    assert first["price"] == Decimal("100.00") and first["product_id"] == 10
    assert rows[2]["user_id"] is None and rows[2]["category_code"] is None


def test_read_events_csv_inferred(spark, csv_path):
    df = tables.read_events(spark, csv_path, schema=None, fmt="csv")
    assert df.count() == 3
    assert dict(df.dtypes)["product_id"] in ("int", "bigint")


def test_append_checked_rejects_whole_batch(spark):
    folder = tempfile.mkdtemp(prefix="clicklake-append-")
    target = spark.createDataFrame([(1, "a")], "x long, y string")
    sinks.overwrite_path(target, folder)
    bad = spark.createDataFrame([("1", "b", "c")], "x string, y string, z string")
    with pytest.raises(sinks.SchemaMismatchError) as err:
        sinks.append_checked(bad, folder)
    assert set(err.value.columns) == {"x", "z"}
    assert spark.read.parquet(folder).count() == 1
    narrower = spark.createDataFrame([("b",)], "y string")
    after = sinks.append_checked(narrower, folder)
    assert sorted(((r["x"], r["y"]) for r in after.collect()), key=repr) == [(1, "a"), (None, "b")]


def test_overwrite_table_replaces_rows(spark):
    first = spark.createDataFrame([(1,), (2,)], "n long")
    sinks.overwrite_table(first, "t_overwrite")
    again = sinks.overwrite_table(first, "t_overwrite")
    assert again.count() == 2
    wider = spark.createDataFrame([(1, "a")], "n long, s string")
    assert sinks.overwrite_table(wider, "t_overwrite").columns == ["n", "s"]


def test_overwrite_table_registered_elsewhere(spark):
    folder = tempfile.mkdtemp(prefix="clicklake-elsewhere-") + "/old"
    spark.range(5).write.parquet(folder)
    spark.catalog.createTable("t_elsewhere", path=folder, source="parquet")
    assert sinks.overwrite_table(spark.range(2), "t_elsewhere").count() == 2
    assert spark.read.parquet(folder).count() == 5


def test_overwrite_managed_table_gains_a_column(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("t_managed")
    wider = spark.createDataFrame([(7, "a")], "id long, s string")
    assert sinks.overwrite_table(wider, "t_managed").collect() == wider.collect()


def test_view_shows_the_newest_row_after_a_replay(spark):
    folder = tempfile.mkdtemp(prefix="clicklake-totals-") + "/table"
    schema = "k long, v long"

    def store(batch_id, rows):
        batch = spark.createDataFrame(rows, schema)
        sinks.write_batch(batch, folder, batch_id)
        sinks.newest_rows_view(spark, "v_totals", folder, batch.schema, "k")

    store(0, [(1, 10), (2, 20)])
    store(10, [(2, 21), (3, 30)])
    store(10, [(2, 21), (3, 30)])
    assert sorted(map(tuple, spark.table("v_totals").collect())) == [(1, 10), (2, 21), (3, 30)]


def _keyword_scorer():
    def score(texts):
        return [("NEGATIVE", 0.9) if "bad" in (t or "") else ("POSITIVE", 0.8) for t in texts]

    return score


def test_score_with_model_runs_on_executors(spark):
    # Made-up review texts for the test.
    df = spark.createDataFrame([(1, "very bad"), (2, "lovely"), (3, "")], "id long, text string").repartition(2)
    out = {r["id"]: (r["label"], r["score"]) for r in text.score_with_model(df, _keyword_scorer, batch_size=1).collect()}
    assert out == {1: ("NEGATIVE", 0.9), 2: ("POSITIVE", 0.8), 3: ("POSITIVE", 0.8)}
