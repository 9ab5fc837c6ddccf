"""Properties of jobs whose exact output is open: dedup, merges, history,
layout, sketches, feed parsing, models and text scoring. Checked against
brute-force computations in DuckDB or NumPy over the same tables."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklake.jobs import corrections, layers, ml, reports, text
from clicklake.operators import history, layout, merge
from clicklake.operators import reports as report_ops
from clicklake.schema import EVENT_COLUMNS
from clicklake.sources import feed

from .conftest import duck

KEY_COLS = ", ".join(EVENT_COLUMNS)


def _multiset(rows):
    return sorted(map(repr, rows))


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, odd, partitions):
    from clicklake.operators import clean, windows

    base = spark.read.parquet(f"{odd}/shop_events_apr.parquet").select(*EVENT_COLUMNS)
    shuffled = base.repartition(partitions)
    for op in (
        windows.running_spend,
        windows.running_event_count,
        lambda df: clean.dedup_events(df, ["user_session", "event_time"]),
        report_ops.profile_events,
        report_ops.event_type_stats,
    ):
        assert _multiset(op(shuffled).collect()) == _multiset(op(base).collect())


def test_dedup_user_time_keeps_one_input_row_per_key(spark, odd):
    out = reports.dedup_events_user_time(spark, odd)
    con = duck(odd)
    n_keys = con.execute("SELECT count(*) FROM (SELECT DISTINCT user_id, event_time FROM shop_events_apr)").fetchone()[0]
    assert out.count() == n_keys
    assert out.groupBy("user_id", "event_time").count().where("count > 1").count() == 0
    inputs = spark.read.parquet(f"{odd}/shop_events_apr.parquet").select(*EVENT_COLUMNS)
    nulls_equal = [out[c].eqNullSafe(inputs[c]) for c in EVENT_COLUMNS]
    cond = nulls_equal[0]
    for c in nulls_equal[1:]:
        cond = cond & c
    assert out.join(inputs, cond, "left_anti").count() == 0


def test_silver_refine_has_one_row_per_positive_key(spark, odd):
    silver = layers.silver_refine(spark, odd)
    con = duck(odd)
    keys = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT user_session, event_time FROM shop_events_apr WHERE price > 0)"
    ).fetchone()[0]
    assert silver.count() == keys
    gold = layers.gold_product_revenue(spark, odd)
    assert gold.where("total_revenue <= 0").count() == 0


def test_incremental_refresh_matches_full_refine(spark, sf001):
    inc = layers.incremental_silver_refresh(spark, sf001)
    full = layers.silver_refine(spark, sf001)
    assert inc.count() == full.count()
    assert inc.select("user_session", "event_time").exceptAll(full.select("user_session", "event_time")).count() == 0


def test_incremental_refresh_survives_a_stop(spark, sf001):
    import datetime as dt
    import tempfile

    from clicklake.plans import layers as layer_plans

    bronze = spark.read.parquet(f"{sf001}/shop_events_apr.parquet").select(*EVENT_COLUMNS)
    utc = dt.timezone.utc
    first = dt.datetime(2025, 4, 1, tzinfo=utc)
    ends = [first + dt.timedelta(days=i + 1) - dt.timedelta(microseconds=1) for i in range(40)]
    stopped = tempfile.mkdtemp(prefix="clicklake-incremental-")
    layer_plans.incremental_silver_refresh(spark, bronze, stopped, ends[:12])
    resumed = layer_plans.incremental_silver_refresh(spark, bronze, stopped, ends)
    straight = layer_plans.incremental_silver_refresh(spark, bronze, tempfile.mkdtemp(prefix="clicklake-incremental-"), ends)
    assert resumed.count() == straight.count()
    keys = ["user_session", "event_time"]
    assert resumed.groupBy(*keys).count().where("count > 1").count() == 0
    assert resumed.select(*keys).exceptAll(straight.select(*keys)).count() == 0


def test_run_layer_job_reports_counts(spark, sf001):
    rows = {r["layer"]: r for r in layers.run_layer_job(spark, sf001).collect()}
    assert rows["bronze"]["status"] == "Bronze Success"
    assert rows["bronze"]["rows_written"] == duck(sf001).execute("SELECT count(*) FROM shop_events_apr").fetchone()[0]
    with pytest.raises(layers.layers.LayerError):
        layers.layers.run_layer(spark, "platinum")


def test_merge_event_batch_refuses_ambiguous_batch(spark, odd):
    con = duck(odd)
    ambiguous = con.execute(
        """
        SELECT count(*) FROM (
          SELECT user_session, event_time FROM event_corrections
          WHERE batch_id = 1 AND user_session IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) c
        WHERE EXISTS (SELECT 1 FROM shop_events_apr t
                      WHERE t.user_session = c.user_session AND t.event_time = c.event_time)
        """
    ).fetchone()[0]
    if ambiguous:
        with pytest.raises(merge.AmbiguousMergeError):
            corrections.merge_event_batch(spark, odd, 1)
    else:
        corrections.merge_event_batch(spark, odd, 1)


def test_merge_event_batch_counts(spark, sf01):
    merged = corrections.merge_event_batch(spark, sf01, 1)
    con = duck(sf01)
    target = con.execute("SELECT count(*) FROM shop_events_apr").fetchone()[0]
    inserted = con.execute(
        """
        SELECT count(*) FROM event_corrections c WHERE batch_id = 1 AND NOT EXISTS (
          SELECT 1 FROM shop_events_apr t WHERE t.user_session = c.user_session AND t.event_time = c.event_time)
        """
    ).fetchone()[0]
    assert merged.count() == target + inserted


def test_history_open_rows_equal_stepwise_merges(spark, sf001):
    apr = spark.read.parquet(f"{sf001}/shop_events_apr.parquet").select(*EVENT_COLUMNS)
    corr = spark.read.parquet(f"{sf001}/event_corrections.parquet")
    hist = corrections.corrected_history(spark, sf001)
    current = apr
    for b in range(1, 13):
        step = merge.upsert(current, corr.where(F.col("batch_id") == b), ["user_session", "event_time"])
        # Materialise each step so the brute force does not nest twelve plans.
        current = spark.createDataFrame(step.collect(), apr.schema)
        if b in (6, 12):
            as_of = history.as_of_version(hist, b)
            assert _multiset(as_of.collect()) == _multiset(current.collect())
    assert _multiset(history.as_of_version(hist, 0).collect()) == _multiset(apr.collect())


def test_bronze_ingest_stamps_one_time_and_keeps_rows(spark, odd):
    import datetime as dt

    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0) - dt.timedelta(seconds=1)
    bronze = layers.bronze_ingest(spark, odd)
    stamps = bronze.select("ingestion_ts").distinct().collect()
    assert len(stamps) == 1
    assert stamps[0][0].replace(tzinfo=dt.timezone.utc) >= start
    apr = spark.read.parquet(f"{odd}/shop_events_apr.parquet").select(*EVENT_COLUMNS)
    again = layers.bronze_ingest(spark, odd).select(*EVENT_COLUMNS)
    assert again.exceptAll(apr).count() == 0 and apr.exceptAll(again).count() == 0


def test_dedup_merge_row_count(spark, odd):
    merged = corrections.dedup_merge_events(spark, odd)
    con = duck(odd)
    target = con.execute("SELECT count(*) FROM shop_events_apr").fetchone()[0]
    unmatched_keys = con.execute(
        """
        SELECT count(*) FROM (SELECT DISTINCT user_id, event_time FROM event_corrections) c
        WHERE NOT EXISTS (SELECT 1 FROM shop_events_apr t WHERE t.user_id = c.user_id AND t.event_time = c.event_time)
        """
    ).fetchone()[0]
    assert merged.count() == target + unmatched_keys


def test_corrected_metrics_match_stepwise_merges(spark, sf001):
    from clicklake.operators import clean
    from clicklake.plans import gold

    apr = spark.read.parquet(f"{sf001}/shop_events_apr.parquet").select(*EVENT_COLUMNS)
    corr = spark.read.parquet(f"{sf001}/event_corrections.parquet")
    current = apr
    for b in range(1, 13):
        step = merge.upsert(current, corr.where(F.col("batch_id") == b), ["user_session", "event_time"])
        current = spark.createDataFrame(step.collect(), apr.schema)
    expected = gold.product_metrics(clean.valid_events(current))
    got = corrections.corrected_product_metrics(spark, sf001)
    assert _multiset(got.collect()) == _multiset(expected.collect())


def test_load_report_and_counts(spark, sf001):
    report = corrections.load_history_report(spark, sf001).collect()
    assert [r["version"] for r in report] == list(range(12, -1, -1))
    assert report[-1]["rows_updated"] == 0
    counts = corrections.version_row_counts(spark, sf001).collect()[0]
    apr = duck(sf001).execute("SELECT count(*) FROM shop_events_apr").fetchone()[0]
    assert counts["earlier_rows"] == apr
    as_time = corrections.events_as_of_time(spark, sf001)
    assert as_time.count() == corrections.events_as_of_version(spark, sf001, 5).count()


def test_append_sample_batch_grows_by_batch(spark, sf001):
    appended = layers.append_sample_batch(spark, sf001)
    apr = duck(sf001).execute("SELECT count(*) FROM shop_events_apr").fetchone()[0]
    assert appended.count() == apr + 100


def test_create_table_fails_without_replace(spark, sf001):
    layers.combine_silver_months(spark, sf001, replace=True)
    with pytest.raises(layers.sinks.TableExistsError):
        layers.combine_silver_months(spark, sf001, replace=False)


def test_partition_lookup_prunes_folders(spark, sf001):
    layers.partition_silver_by_date_type(spark, sf001)
    lookup = layers.purchase_lookup_by_day(spark, sf001, laid_out=True)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "event_type" in filters and "purchase" in filters and "event_date" in filters
    assert len(lookup.inputFiles()) > 1
    assert lookup.select(F.input_file_name()).distinct().count() == 1
    plain = layers.purchase_lookup_by_day(spark, sf001, laid_out=False)
    assert _multiset(lookup.collect()) == _multiset(plain.collect())


def test_zorder_narrows_file_ranges(spark, sf01):
    clustered = layers.zorder_silver(spark, sf01)
    combined = spark.table(layers.SILVER_ALL)
    assert _multiset(clustered.collect()) == _multiset(combined.collect())
    span = clustered.withColumn("f", F.input_file_name()).groupBy("f").agg(
        (F.max("user_id") - F.min("user_id")).alias("u"), (F.max("product_id") - F.min("product_id")).alias("p")
    )
    full = clustered.agg((F.max("user_id") - F.min("user_id")).alias("u")).collect()[0]["u"]
    widths = [r["u"] for r in span.collect()]
    assert sum(widths) / len(widths) < full


def _file_spans(df, cols):
    spans = df.withColumn("f", F.input_file_name()).groupBy("f").agg(
        *[(F.max(c) - F.min(c)).alias(c) for c in cols]
    )
    return spans.collect()


def test_zorder_files_span_narrow_ranges_of_both_columns(spark, sf01):
    import tempfile

    cols = ["user_id", "product_id"]
    rows = spark.read.parquet(f"{sf01}/shop_events_apr.parquet").select(*EVENT_COLUMNS)
    rows = rows.where("user_id IS NOT NULL").withColumn("part", F.lit(1))
    folder = tempfile.mkdtemp(prefix="clicklake-zorder-")
    plain = layout.write_partitioned(rows, f"{folder}/plain", by=["part"], rows_per_file=1000)
    clustered = layout.write_zordered(rows, f"{folder}/z", cols, by=["part"], rows_per_file=1000)
    assert _multiset(clustered.collect()) == _multiset(plain.collect())
    full = {c: rows.agg(F.max(c) - F.min(c)).collect()[0][0] for c in cols}

    def mean_span(df):
        spans = _file_spans(df, cols)
        return sum(sum(r[c] / full[c] for c in cols) for r in spans) / len(spans)

    assert mean_span(clustered) < 0.5 * mean_span(plain)


def test_interleave_bits_orders_like_morton(spark):
    df = spark.createDataFrame([(a, b) for a in range(4) for b in range(4)], "a long, b long")
    z = {(r["a"], r["b"]): r["z"] for r in df.select("a", "b", layout.interleave_bits(F.col("a"), F.col("b"), 2).alias("z")).collect()}
    assert z[(0, 0)] == 0 and z[(0, 1)] == 1 and z[(1, 0)] == 2 and z[(1, 1)] == 3 and z[(3, 3)] == 15


def test_approx_distinct_within_five_percent(spark, sf01):
    approx = {r["event_type"]: r["approx_users"] for r in reports.approx_distinct_users_by_type(spark, sf01).collect()}
    exact = dict(
        duck(sf01).execute(
            "SELECT event_type, count(DISTINCT user_id) FROM "
            "(SELECT * FROM shop_events_mar UNION ALL SELECT * FROM shop_events_apr) GROUP BY event_type"
        ).fetchall()
    )
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_median_rank_error(spark, sf01):
    got = {r["category_code"]: r for r in reports.approx_median_price_by_category(spark, sf01).collect()}
    rows = duck(sf01).execute(
        "SELECT category_code, list(price ORDER BY price) FROM shop_events_apr "
        "WHERE price > 0 AND category_code IS NOT NULL GROUP BY category_code"
    ).fetchall()
    assert len(rows) == len(got)
    for code, prices in rows:
        n = len(prices)
        assert got[code]["n_prices"] == n
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        positions = [i + 1 for i, p in enumerate(prices) if p == got[code]["approx_median_price"]]
        assert positions and min(abs(p - target) for p in positions) <= slack


def test_feed_lines_land_exactly_once(spark, odd):
    valid = layers.ingest_feed_with_quarantine(spark, odd)
    bad = spark.table("feed_quarantine")
    total = spark.read.parquet(f"{odd}/feed_lines.parquet").count()
    assert valid.count() + bad.count() == total
    assert valid.select("source_file", "line_number").intersect(bad.select("source_file", "line_number")).count() == 0
    assert bad.where("reason IS NULL OR reason = ''").count() == 0


def test_linear_fit_matches_least_squares(spark, sf01):
    result = ml.purchase_regression_linear(spark, sf01).collect()[0]
    rows = ml.train_test_split_products(spark, sf01).where(
        "views IS NOT NULL AND cart_adds IS NOT NULL AND purchases IS NOT NULL"
    ).collect()
    train = np.array([[1.0, r["views"], r["cart_adds"], r["purchases"]] for r in rows if not r["is_test"]])
    test = np.array([[1.0, r["views"], r["cart_adds"], r["purchases"]] for r in rows if r["is_test"]])
    beta, *_ = np.linalg.lstsq(train[:, :3], train[:, 3], rcond=None)
    assert math.isclose(result["intercept"], beta[0], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(result["coef_views"], beta[1], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(result["coef_cart_adds"], beta[2], rel_tol=1e-6, abs_tol=1e-9)
    pred = test[:, :3] @ beta
    r2 = 1 - ((test[:, 3] - pred) ** 2).sum() / ((test[:, 3] - test[:, 3].mean()) ** 2).sum()
    assert math.isclose(result["r2"], r2, rel_tol=1e-6)


def test_models_beat_the_mean(spark, sf01):
    split = ml.train_test_split_products(spark, sf01).where("views IS NOT NULL AND purchases IS NOT NULL")
    baseline = ml.models.mean_baseline_r2(split.where(~F.col("is_test")), split.where(F.col("is_test")))
    forest = ml.purchase_regression_forest(spark, sf01, trees=20).collect()[0]
    assert forest["r2"] > baseline
    compared = {r["model_type"]: r for r in ml.compare_purchase_models(spark, sf01).collect()}
    assert set(compared) == {"linear_regression", "decision_tree", "random_forest"}
    assert compared["decision_tree"]["params"] == "max_depth=5"
    for row in compared.values():
        assert row["r2_score"] > baseline and row["run_name"] == row["model_type"] + "_model"


def test_predictions_use_saved_model(spark, sf001):
    preds = ml.purchase_linear_predictions(spark, sf001)
    coef = ml.purchase_regression_linear(spark, sf001).collect()[0]
    feats = spark.table("gold.product_ml_features")
    joined = preds.join(feats, "product_id").collect()
    for r in joined[:50]:
        expected = coef["intercept"] + coef["coef_views"] * r["views"] + coef["coef_cart_adds"] * r["cart_adds"]
        assert math.isclose(r["prediction"], expected, rel_tol=1e-9, abs_tol=1e-9)


def test_sentiment_labels_and_scores(spark):
    # Made-up reviews for the test.
    good, bad = "charming lamp, my kids adore it", "the handle snapped and it smells"
    rows = [(good, 5), (good, 4), (bad, 1), (bad, 2), ("", 3), ("   ", None), (None, 5)]
    df = spark.createDataFrame(rows, "review_text string, rating int")
    found = text.text.score_sentiment(df, text.text.fit_sentiment(text.text.rated_texts(df))).collect()
    scored = {r["review_text"]: r for r in found}
    assert len(found) == 6 and len(scored) == 4
    assert scored[good]["label"] == "POSITIVE"
    assert scored[bad]["label"] == "NEGATIVE"
    assert all(0.5 <= r["score"] <= 1.0 for r in found)


def test_sentiment_without_ratings(spark):
    df = spark.createDataFrame([("fine", None)], "review_text string, rating int")
    model = text.text.fit_sentiment(text.text.rated_texts(df))
    assert text.text.score_sentiment(df, model).count() == 1
    assert text.text.score_sentiment(df.limit(0), model).count() == 0


def test_sentiment_model_on_held_out_reviews(spark, sf1, tmp_path):
    model_dir = f"{tmp_path}/model"
    scored = text.fit_review_sentiment(spark, sf1, model_dir)
    recorded = spark.read.parquet(f"{model_dir}/metrics").first()["balanced_accuracy"]
    pairs = [(r["actual"], r["label"]) for r in scored.collect()]
    shares = [np.mean([label == kind for actual, label in pairs if actual == kind]) for kind in ("POSITIVE", "NEGATIVE")]
    assert math.isclose(recorded, np.mean(shares))
    assert recorded >= 0.75
    with_text = spark.read.parquet(f"{sf1}/product_reviews.parquet").where("review_text is not null").count()
    assert text.score_review_sentiment(spark, sf1, model_dir).count() == with_text


def test_export_one_record_per_distinct_text(spark, odd):
    out = text.export_sentiment_predictions(spark, odd)
    con = duck(odd)
    distinct, total = con.execute(
        "SELECT count(DISTINCT review_text), count(review_text) FROM product_reviews"
    ).fetchone()
    assert out.count() == distinct
    assert out.select("num_text_samples").distinct().collect()[0][0] == total
    texts = {r[0] for r in con.execute("SELECT DISTINCT review_text FROM product_reviews WHERE review_text IS NOT NULL").fetchall()}
    assert {r["text"] for r in out.select("text").collect()} == texts


def test_history_follows_changed_input(spark, sf001):
    folder = tempfile.mkdtemp(prefix="clicklake-changed-")
    for name in ("event_corrections", "load_batches"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    april = spark.read.parquet(f"{sf001}/shop_events_apr.parquet")
    april.write.parquet(f"{folder}/shop_events_apr.parquet")
    assert corrections.events_as_of_version(spark, folder, 0).count() == april.count()
    april.limit(10).write.mode("overwrite").parquet(f"{folder}/shop_events_apr.parquet")
    assert corrections.events_as_of_version(spark, folder, 0).count() == 10


def test_layout_keeps_empty_text_and_empty_tables(spark):
    rows = [(1, 2, "", "x"), (None, 3, None, "y"), (4, None, " a", "z")]
    df = spark.createDataFrame(rows, "user_id long, product_id long, event_type string, v string")
    for write in (layout.write_partitioned, layout.write_zordered):
        for table in (df, df.limit(0), df.withColumn("user_id", F.lit(None).cast("long"))):
            folder = tempfile.mkdtemp(prefix="clicklake-layout-") + "/t"
            assert _multiset(write(table, folder, by=["event_type"]).collect()) == _multiset(table.collect())


def test_profile_without_prices_is_one_row(spark, sf001):
    april = spark.read.parquet(f"{sf001}/shop_events_apr.parquet")
    for df in (april.limit(0), april.withColumn("price", F.lit(None).cast("decimal(12,2)"))):
        assert [r["median_price"] for r in report_ops.profile_events(df).collect()] == [None]


def test_feed_rejects_fields_ending_in_a_line_feed(spark):
    values = spark.createDataFrame([("12\n", "1.50\n", "2025-05-03 14:22:01\n")], "i string, p string, t string")
    parsed = values.select(feed.parse_long(F.col("i")), feed.parse_price(F.col("p")), feed.parse_time(F.col("t"))).first()
    assert tuple(parsed) == (None, None, None)


def test_metrics_are_kept_with_the_model(spark, sf001):
    folder = tempfile.mkdtemp(prefix="clicklake-model-") + "/linear"
    reported = ml.fit_and_save_linear(spark, sf001, folder).collect()
    assert spark.read.parquet(f"{folder}/metrics").collect() == reported


def test_features_outlive_their_table(spark, sf001, sf01):
    split = ml.train_test_split_products(spark, sf001)
    before = _multiset(split.collect())
    # As when another run replaces the table meanwhile.
    ml.product_ml_features(spark, sf01)
    assert _multiset(split.collect()) == before
