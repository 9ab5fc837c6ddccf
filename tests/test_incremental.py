"""Incremental gold metrics and silver: equal to a rebuild, across stops, reruns and growing input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicklake.jobs import layers
from clicklake.jobs.common import APRIL, events
from clicklake.plans import gold, gold_loads
from clicklake.plans.layers import rows_silver_lacks

REBUILT = {"daily": gold.daily_metrics, "category": gold.category_metrics, "product": gold.product_metrics}


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def april(spark, sf001):
    return events(spark, sf001, APRIL).cache()


def _assert_rebuilt(spark, received, root) -> None:
    for table, rebuild in REBUILT.items():
        rebuilt = rebuild(gold_loads.dated_events(received))
        current = gold_loads.current_metrics(spark, root, table)
        assert current.columns == rebuilt.columns
        assert _rows(current) == _rows(rebuilt)


def test_metrics_equal_a_rebuild_after_every_run(spark, april, tmp_path, monkeypatch):
    root = str(tmp_path / "gold")
    for until in (dt.date(2025, 4, 3), dt.date(2025, 4, 4), dt.date(2025, 4, 20)):
        gold_loads.apply_loads(april, root, until)
        _assert_rebuilt(spark, april.where(F.col("received_at") < F.lit(str(until + dt.timedelta(1))).cast("timestamp")), root)

    # A run that stops between two tables has no effect, and its loads are taken again.
    before = _rows(gold_loads.revisions(spark, root, "daily"))
    with monkeypatch.context() as patch:
        patch.setitem(gold_loads.KEYS, "product", ["no such column"])
        with pytest.raises(Exception):
            gold_loads.apply_loads(april, root)
    assert _rows(gold_loads.revisions(spark, root, "daily")) == before
    gold_loads.apply_loads(april, root)
    _assert_rebuilt(spark, april, root)

    # Nothing is pending now; a load in several runs leaves the same history as in one.
    done = _rows(gold_loads.revisions(spark, root, "daily"))
    gold_loads.apply_loads(april, root)
    assert _rows(gold_loads.revisions(spark, root, "daily")) == done
    gold_loads.apply_loads(april, str(tmp_path / "at_once"))
    assert _rows(gold_loads.revisions(spark, str(tmp_path / "at_once"), "daily")) == done


def test_no_events(spark, april, tmp_path):
    gold_loads.apply_loads(april.limit(0), str(tmp_path))
    assert gold_loads.current_metrics(spark, str(tmp_path), "product").count() == 0


def test_silver_takes_only_rows_received_since(spark, april, tmp_path):
    data, table = str(tmp_path), f"{tmp_path}/{APRIL}.parquet"
    early = F.col("received_at") < F.lit("2025-04-03").cast("timestamp")
    april.where(early).write.parquet(table)
    first = layers.incremental_silver_refresh(spark, data)
    held = first.count()
    files = set(first.inputFiles())
    assert set(layers.incremental_silver_refresh(spark, data).inputFiles()) == files
    april.where(~early & (F.col("received_at") < F.lit("2025-04-05").cast("timestamp"))).write.mode("append").parquet(table)
    second = layers.incremental_silver_refresh(spark, data)
    assert files < set(second.inputFiles())
    assert second.count() > held
    assert second.count() == second.select("user_session", "event_time").distinct().count()


def test_new_rows_are_shuffled_once_to_find_those_silver_lacks(spark, capsys):
    schema = "user_session string, event_time timestamp, received_at timestamp"
    one, two = dt.datetime(2025, 4, 1, 8), dt.datetime(2025, 4, 1, 9)
    new = spark.createDataFrame([(None, one, one), (None, two, two), (None, two, one), ("", one, one), ("a", one, one), ("a", two, two)], schema)
    silver = spark.createDataFrame([(None, one, one), ("a", two, one)], schema)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        found = rows_silver_lacks(new, silver)
        capsys.readouterr()
        found.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
        assert _rows(found) == _rows(spark.createDataFrame([(None, two, one), ("", one, one), ("a", one, one)], schema))
    finally:
        spark.conf.set(setting, before)
