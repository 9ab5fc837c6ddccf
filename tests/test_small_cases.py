"""Hand-computed cases on a ten-event table with NULLs, ties and bad prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clicklake.operators import clean, history, joins, merge, reports, windows
from clicklake.plans import features, gold, layers
from clicklake.schema import EVENT_SCHEMA

UTC = dt.timezone.utc

# (event_id, time, type, product, category, brand, price, user, session); 2019-11-01 is a Friday.
ROWS = [
    (1, "2019-11-01 09:00:00", "view", 10, "tech.phone", "acme", "100.00", 1, "s1"),
    (2, "2019-11-01 09:00:00", "cart", 10, "tech.phone", "acme", "100.00", 1, "s1"),
    (3, "2019-11-01 09:05:00", "purchase", 10, "tech.phone", "acme", "100.00", 1, "s1"),
    (4, "2019-11-01 10:00:00", "view", 10, "tech.phone", None, "120.00", 2, "s2"),
    (5, "2019-11-02 11:00:00", "view", 20, "home.kitchen.kettle", "bolt", "30.00", 2, "s3"),
    (6, "2019-11-02 12:00:00", "purchase", 30, None, "bolt", "50.00", 3, "s4"),
    (7, "2019-11-03 08:00:00", "view", 20, "home.kitchen.kettle", "bolt", "0.00", 3, "s5"),
    (8, "2019-11-03 09:00:00", "view", 20, "home.kitchen.kettle", "bolt", "30.00", None, "s6"),
    (9, "2019-11-04 07:00:00", "purchase", 40, "toys", "cog", None, 4, "s7"),
    (10, "2019-11-04 08:00:00", "view", 10, "tech.phone", "acme", "110.00", 5, "s8"),
]


@pytest.fixture(scope="module")
def small(spark):
    def ts(s):
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)

    data = [
        (ts(t), typ, p, cat, br, Decimal(pr) if pr is not None else None, u, sess, ts(t), eid)
        for eid, t, typ, p, cat, br, pr, u, sess in ROWS
    ]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields) + ", event_id long"
    return spark.createDataFrame(data, schema)


def ids(df):
    return sorted(r["event_id"] for r in df.select("event_id").collect())


def test_price_above_is_strict_and_drops_nulls(small):
    assert ids(clean.price_above(small, 100)) == [4, 10]


def test_valid_events(small):
    assert ids(clean.valid_events(small)) == [1, 2, 3, 4, 5, 6, 10]


def test_silver_dedups_after_positive_filter(small):
    silver = layers.silver(small)
    kept = ids(silver)
    # Events 1 and 2 share a session and time; either may survive, never both.
    assert kept in ([1, 3, 4, 5, 6, 8, 10], [2, 3, 4, 5, 6, 8, 10])
    names = {r["event_id"]: r["product_name"] for r in silver.collect()}
    assert names[6] == "Other" and names[10] == "phone" and names[5] == "kettle"


def test_brand_revenue_after_valid(small):
    got = {r["brand"]: r["total_revenue"] for r in reports.brand_revenue(clean.valid_events(small)).collect()}
    assert got == {"acme": Decimal("410.00"), None: Decimal("120.00"), "bolt": Decimal("80.00")}
    ordered = [r["brand"] for r in reports.brand_revenue(clean.valid_events(small)).collect()]
    assert ordered == ["acme", None, "bolt"]


def test_product_revenue_after_silver(small):
    got = sorted(tuple(r) for r in reports.product_revenue(layers.silver(small)).collect())
    assert got == [(10, "phone", Decimal("430.00")), (20, "kettle", Decimal("60.00")), (30, "Other", Decimal("50.00"))]


def test_top_purchased_products(small):
    got = [tuple(r) for r in reports.top_purchased_products(small, 5).collect()]
    assert got == [(10, "phone", Decimal("100.00")), (30, "Other", Decimal("50.00")), (40, "toys", None)]


def test_running_totals_share_ties(small):
    counts = windows.running_event_count(small.drop("event_id"))
    spend = windows.running_spend(small)
    u1 = sorted((r["event_time"], r["cumulative_events"]) for r in counts.where("user_id = 1").collect())
    assert [c for _, c in u1] == [2, 2, 3]
    s1 = sorted((r["event_time"], r["running_total_spend"]) for r in spend.where("user_id = 1").collect())
    assert [s for _, s in s1] == [Decimal("200.00"), Decimal("200.00"), Decimal("300.00")]
    nulls = spend.where("user_id IS NULL").collect()
    assert [r["running_total_spend"] for r in nulls] == [Decimal("30.00")]
    assert counts.count() == 10


def test_category_conversion(small):
    rows = {r["category_code"]: r for r in reports.category_conversion(reports.category_event_pivot(small)).collect()}
    assert rows["tech.phone"]["conversion_rate"] == 33.33
    assert rows["home.kitchen.kettle"]["conversion_rate"] is None
    assert rows["toys"]["conversion_rate"] is None
    assert rows["toys"]["view"] is None and rows["toys"]["purchase"] == 1


def test_funnel(small):
    rows = [tuple(r) for r in reports.funnel(small).collect()]
    assert rows == [("view", 4, None), ("cart", 1, None), ("purchase", 3, 75.0)]


def test_profile(small):
    r = reports.profile_events(small).collect()[0]
    assert (r["total_events"], r["distinct_brands"], r["distinct_products"]) == (10, 3, 4)
    assert round(r["avg_price"], 2) == 71.11
    assert r["min_price"] == Decimal("0.00") and r["max_price"] == Decimal("120.00")
    assert r["median_price"] == 100.0


def test_weekend_price_gap(small):
    r = reports.weekend_price_gap(small).collect()[0]
    assert r["weekday_avg"] == 106.0 and r["weekend_avg"] == 27.5
    assert round(r["percent_diff"], 2) == -74.06


def test_product_ml_features(small):
    rows = {r["product_id"]: r for r in features.product_ml_features(small).collect()}
    assert (rows[10]["views"], rows[10]["cart_adds"], rows[10]["purchases"]) == (5, 1, 1)


def test_dimension_joins_keep_multiplicity(small):
    products = joins.distinct_products(small)
    assert products.count() == 5
    assert joins.join_products(small, products).count() == 15
    users = joins.distinct_users(small)
    assert users.count() == 6
    joined = joins.join_users(small, users)
    assert joined.count() == 10
    assert joined.where("user_id IS NULL").select("returning_user").collect()[0][0] is False


def test_event_features_drop_null_brands_first(small):
    rows = features.event_features(small).collect()
    assert len(rows) == 9
    p10 = [r for r in rows if r["product_id"] == 10]
    assert {r["product_event_count"] for r in p10} == {4}
    assert {r["product_avg_price"] for r in p10} == {102.5}
    assert {r["user_activity_bucket"] for r in rows} == {"low"}


def test_dedup_merge_into_itself(small):
    merged = merge.upsert_deduped(small.drop("event_id"), small.drop("event_id"), ["user_id", "event_time"])
    assert merged.count() == 11


def test_gold_metrics(small):
    silver = clean.dated_events(small)
    pm = {(r["product_id"], r["brand"]): r for r in gold.product_metrics(silver).collect()}
    assert pm[(10, "acme")]["revenue"] == Decimal("100.00")
    assert pm[(10, "acme")]["conversion_rate"] == 50.0
    assert pm[(30, "bolt")]["conversion_rate"] is None
    daily = {str(r["event_date"]): r for r in gold.daily_metrics(silver).collect()}
    assert daily["2019-11-01"]["daily_views"] == 2 and daily["2019-11-01"]["daily_purchases"] == 1


# ---------------------------------------------------------------- upsert and history


@pytest.fixture(scope="module")
def kv(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "e"), (None, "d")], "k int, v string")
    source = spark.createDataFrame([(1, "x", 0), (3, "y", 0), (4, None, 0), (None, "z", 0)], "k int, v string, extra int")
    return target, source


def test_upsert_rules(kv):
    target, source = kv
    got = sorted(merge.upsert(target, source, ["k"]).collect(), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    assert [tuple(r) for r in got] == [(1, "x"), (1, "x"), (2, "c"), (3, "y"), (4, None), (None, "d"), (None, "z")]


def test_upsert_ambiguous_match_fails(spark, kv):
    target, source = kv
    twice = source.unionByName(spark.createDataFrame([(1, "w", 0)], "k int, v string, extra int"))
    with pytest.raises(merge.AmbiguousMergeError):
        merge.upsert(target, twice, ["k"])
    repeated_insert = source.unionByName(spark.createDataFrame([(3, "y", 0)], "k int, v string, extra int"))
    assert merge.upsert(target, repeated_insert, ["k"]).where("k = 3").count() == 2


def test_history_versions_and_loads(spark, kv):
    target, source = kv
    hist = history.upsert_with_history(history.start_history(target), source, ["k"], 1)
    assert history.as_of_version(hist, 0).count() == 5
    assert history.as_of_version(hist, 1).count() == 7
    loads = spark.createDataFrame(
        [(0, dt.datetime(2024, 2, 1, tzinfo=UTC), "WRITE"), (1, dt.datetime(2024, 2, 2, tzinfo=UTC), "MERGE")],
        "batch_id long, loaded_at timestamp, operation string",
    )
    report = {r["version"]: r for r in history.load_history(hist, loads).collect()}
    assert (report[1]["rows_updated"], report[1]["rows_inserted"]) == (3, 2)
    assert (report[0]["rows_updated"], report[0]["rows_inserted"]) == (0, 5)
    assert history.version_at(loads, dt.datetime(2024, 2, 1, 12, tzinfo=UTC)) == 0
    assert history.version_at(loads, dt.datetime(2024, 3, 1, tzinfo=UTC)) == 1
    with pytest.raises(ValueError):
        history.version_at(loads, dt.datetime(2024, 1, 15, tzinfo=UTC))


def test_history_open_rows_equal_upsert(kv):
    target, source = kv
    hist = history.upsert_with_history(history.start_history(target), source, ["k"], 1)
    open_rows = sorted(map(tuple, history.current_rows(hist).collect()), key=repr)
    merged = sorted(map(tuple, merge.upsert(target, source, ["k"]).collect()), key=repr)
    assert open_rows == merged


def test_closed_form_history_matches_stepwise(spark, kv):
    target, _ = kv
    batches = spark.createDataFrame(
        [
            (1, "x", 1), (3, "y", 1), (3, "y", 1), (None, "z", 1),
            (1, "p", 2), (3, "q", 2), (5, "n", 2),
            (2, "r", 4), (5, "m", 4),
        ],
        "k int, v string, batch_id long",
    )
    closed = history.apply_batches_with_history(target, batches, ["k"], "batch_id")
    step = history.start_history(target)
    for b in (1, 2, 4):
        step = history.upsert_with_history(step, batches.where(F.col("batch_id") == b).drop("batch_id"), ["k"], b)
    expected = sorted(map(tuple, step.collect()), key=repr)
    assert sorted(map(tuple, closed.collect()), key=repr) == expected


def test_hot_key_keeps_the_partition_count(spark):
    batches = spark.createDataFrame([(k, "n", 1 + k % 2) for k in range(50)], "k int, v string, batch_id long")
    sizes = []
    for copies in (1, 3000):
        table = spark.range(50 + copies).select(F.greatest(F.col("id") - copies, F.lit(0)).cast("int").alias("k"), F.lit("o").alias("v"))
        found = history.apply_batches_with_history(table, batches, ["k"], "batch_id")
        assert found.count() == 2 * (50 + copies)
        sizes.append(found.rdd.getNumPartitions())
    assert sizes[1] <= sizes[0] + 8


def test_running_totals_do_not_depend_on_bucket_width(small):
    base = sorted(map(tuple, windows.running_spend(small).collect()), key=repr)
    for seconds in (60, 86_400 * 30):
        other = sorted(map(tuple, windows.running_spend(small, bucket_seconds=seconds).collect()), key=repr)
        assert other == base


def test_closed_form_history_detects_ambiguity(spark, kv):
    target, _ = kv
    batches = spark.createDataFrame([(2, "x", 1), (2, "y", 1)], "k int, v string, batch_id long")
    with pytest.raises(merge.AmbiguousMergeError):
        history.apply_batches_with_history(target, batches, ["k"], "batch_id")


def test_changes_between(spark, kv):
    target, source = kv
    hist = history.upsert_with_history(history.start_history(target), source, ["k"], 1)
    changes = {(r["k"], r["v"], r["change_type"]) for r in history.changes_between(hist, 0, 1, ["k"]).collect()}
    assert (1, "a", "update_preimage") in changes and (1, "x", "update_postimage") in changes
    assert (3, "y", "insert") in changes and (None, "z", "insert") in changes


@pytest.mark.parametrize("values", [[5, 1, 3, 3, 9, 2], [7], [4, 4, 4, 1], list(range(1, 102)), [2, 8]])
def test_exact_median_matches_numpy(spark, values):
    import numpy as np

    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x long")
    for buckets in (2, 4, 1024):
        assert reports.exact_median(df, "x", buckets=buckets) == float(np.median(values))


def test_calendar_parts_ignore_the_session_time_zone(spark):
    from clicklake.functions import columns

    moment = dt.datetime(2019, 11, 3, 2, 30, tzinfo=UTC)  # a Sunday, 02:30 UTC
    df = spark.createDataFrame([(moment,)], "t timestamp")
    parts = df.select(
        columns.utc_date("t").alias("d"), columns.utc_hour("t").alias("h"), columns.day_of_week("t").alias("w")
    )
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = parts.collect()[0]
            assert (str(row["d"]), row["h"], row["w"]) == ("2019-11-03", 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
