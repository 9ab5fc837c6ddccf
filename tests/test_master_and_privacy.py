"""The agreed row of each product, erasing users, and predicting buyers, on small events made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clicklake.jobs import ml, privacy
from clicklake.operators import erase, products
from clicklake.plans import buyers

from .compare import assert_same
from .conftest import duck

DAY = dt.datetime(2025, 3, 1)


def _events(spark, rows):
    schema = """event_time timestamp, event_type string, product_id long, category_code string, brand string,
                price decimal(12,2), user_id long, user_session string, received_at timestamp"""
    return spark.createDataFrame(rows, schema)


def test_products_agree_on_the_most_frequent_names(spark):
    def seen(hour, brand, category, price, product=1, sent=0):
        at = DAY + dt.timedelta(hours=hour)
        return at, "view", product, category, brand, None if price is None else Decimal(price), 5, "s", at + dt.timedelta(hours=sent)

    rows = [
        *(seen(0, "acme", "a.b", 3, sent=i) for i in range(5)),
        seen(1, " Zeta ", None, 4),
        seen(2, "ZETA", "c", 6),
        seen(2, "zeta", "C ", 7),
        seen(3, "  ", "", 0),
        seen(4, None, None, None),
        seen(9, None, " ", -1, product=2),
    ]
    found = {r["product_id"]: tuple(r)[1:] for r in products.product_master(_events(spark, rows)).collect()}
    assert found[1] == ("zeta", "c", Decimal(7), DAY, DAY + dt.timedelta(hours=4))
    assert found[2] == (None, None, None, DAY + dt.timedelta(hours=9), DAY + dt.timedelta(hours=9))


def test_erasing_takes_rows_that_a_session_gives_away(spark, tmp_path):
    tables = {
        "events": spark.createDataFrame(
            [(1, "a", 0), (None, "a", 1), (2, "a", 2), (None, "b", 3), (None, "", 4), (None, None, 5), (1, "", 6), (2, "b", 7), (2, "b", 7)],
            "user_id long, user_session string, n int",
        ),
        "feed": spark.createDataFrame(
            [(" 1 ", "b", 0), ("1x", "a", 1), ("", "c", 2), ("99999999999999999999", "b", 3), (None, "c", 4), ("3", "b", 5)],
            "user_id string, user_session string, n int",
        ),
        "reviews": spark.createDataFrame([(1, 0), (None, 1), (3, 2)], "user_id long, n int"),
    }
    users = spark.createDataFrame([(1,), (1,), (None,), (77,)], "user_id long")
    report = erase.erase_users(tables, users, f"{tmp_path}/once")
    assert report == [("events", 9, 4, 5), ("feed", 6, 3, 3), ("reviews", 3, 1, 2)]
    left = {name: spark.read.parquet(f"{tmp_path}/once/{name}.parquet") for name in tables}
    assert sorted(r["n"] for r in left["events"].collect()) == [2, 4, 5, 7, 7]
    assert sorted(r["n"] for r in left["feed"].collect()) == [2, 4, 5]
    again = erase.erase_users(left, users, f"{tmp_path}/twice")
    assert [erased for _, _, erased, _ in again] == [0, 0, 0]


def test_jobs_can_read_the_tables_that_erasing_left(spark, sf001, tmp_path):
    first = privacy.erase_users(spark, sf001, folder=f"{tmp_path}/left").collect()
    assert all(r["rows_erased"] > 0 for r in first)
    assert_same(privacy.erase_users(spark, f"{tmp_path}/left"), duck(sf001), f"""
        SELECT * FROM (VALUES {", ".join(f"('{r[0]}', {r[3]}, 0, {r[3]})" for r in first)}) v(table_name, rows_before, rows_erased, rows_left)""")


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_known_user_is_scored(spark, request, folder):
    path = request.getfixturevalue(folder)
    scored = ml.predict_next_buyers(spark, path)
    assert_same(scored.drop("score"), duck(path), ml.KNOWN_BUYERS_SQL)
    assert scored.where("score BETWEEN 0 AND 1").count() == scored.count()


def test_scores_rest_on_what_came_before(spark, sf01):
    march = ml.both_months(spark, sf01)
    cutoff = "2025-04-01 00:00:00"
    later = march.where(F.col("event_time") < F.lit(f"{cutoff}+00:00").cast("timestamp"))
    whole, early = (buyers.buyer_features(e, cutoff).drop("bought") for e in (march, later))
    assert whole.exceptAll(early).isEmpty() and early.exceptAll(whole).isEmpty()


def test_buyers_rank_above_others(spark, sf1, tmp_path):
    users = buyers.buyer_features(ml.both_months(spark, sf1), "2025-04-01 00:00:00").cache()
    buyers.fit_buyers(users).write().save(f"{tmp_path}/model")
    measures = buyers.buyer_measures(buyers.score_buyers(PipelineModel.load(f"{tmp_path}/model"), users)).first()
    assert measures["ranked_right"] > 0.55
    assert measures["mean_score"] == pytest.approx(measures["buyer_share"], rel=0.2)
