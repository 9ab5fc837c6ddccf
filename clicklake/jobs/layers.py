"""Layer, gold-metric, layout and ingest jobs.

Jobs that store tables write to the session catalog (``bronze_events``,
``gold.product_ml_features``, ...) or to folders below the shared output
folder, and return what they stored, read back. Each ``*_SQL`` constant
states in DuckDB SQL, over the stored tables, what the job returns.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.jobs.common import APRIL, FEED, JUNE, MARCH, both_months, dated_silver, events
from clicklake.operators import clean, layout, lookup, products, reports
from clicklake.plans import gold, gold_loads, layers
from clicklake.schema import EVENT_SCHEMA
from clicklake.session import new_run_dir
from clicklake.sources import feed, sinks
from clicklake.sources.reuse import state_for_growing, stored_once
from clicklake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- medallion layers


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """April events with their declared schema into ``bronze_events``, stamped once."""
    raw = clean.project(spark.read.schema(EVENT_SCHEMA).parquet(table_path(data_dir, APRIL)), EVENT_SCHEMA.names)
    return layers.write_bronze(spark, raw)


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bronze_events`` cleaned into ``silver_events`` (bronze is loaded first)."""
    bronze_ingest(spark, data_dir)
    return layers.write_silver(spark)


def gold_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product and name over ``silver_events`` into ``gold_product_revenue``."""
    silver_refine(spark, data_dir)
    return layers.write_gold(spark)


def run_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the bronze, silver and gold layers in turn and reports each run."""
    raw = spark.read.schema(EVENT_SCHEMA).parquet(table_path(data_dir, APRIL))
    rows = [layers.run_layer(spark, layer, raw if layer == "bronze" else None) for layer in ("bronze", "silver", "gold")]
    return spark.createDataFrame(rows, "layer string, status string, rows_written long")


def brand_revenue_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder-based raw copy, valid events and revenue by brand for April."""
    root = new_run_dir(spark, "brand_revenue_layers")
    return layers.brand_pipeline(events(spark, data_dir, APRIL), root)


BRAND_REVENUE_LAYERS_SQL = """
SELECT brand, CAST(sum(price) AS DECIMAL(22,2)) AS total_revenue
FROM shop_events_apr WHERE user_id IS NOT NULL AND price > 0
GROUP BY brand ORDER BY total_revenue DESC NULLS LAST, brand NULLS LAST
"""

DATED_SILVER_APR_SQL = """
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM shop_events_apr WHERE user_id IS NOT NULL AND price > 0
"""
DATED_SILVER_MAR_SQL = DATED_SILVER_APR_SQL.replace("shop_events_apr", "shop_events_mar")


def dated_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid April events with their UTC date, stored as ``silver_events_apr``."""
    return sinks.overwrite_table(dated_silver(spark, data_dir, APRIL), "silver_events_apr")


DATED_SILVER_EVENTS_SQL = DATED_SILVER_APR_SQL


def _metrics_sql(keys: str, silver_sql: str) -> str:
    return f"""
SELECT {keys},
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS revenue,
       CAST((20000 * count(*) FILTER (WHERE event_type = 'purchase') + count(*) FILTER (WHERE event_type = 'view'))
            // NULLIF(2 * count(*) FILTER (WHERE event_type = 'view'), 0) AS DOUBLE) / 100.0 AS conversion_rate
FROM ({silver_sql}) GROUP BY {keys}
"""


def _daily_sql(silver_sql: str) -> str:
    return f"""
SELECT event_date,
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS daily_revenue,
       count(*) FILTER (WHERE event_type = 'purchase') AS daily_purchases,
       count(*) FILTER (WHERE event_type = 'view') AS daily_views
FROM ({silver_sql}) GROUP BY event_date
"""


def gold_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """April revenue and conversion per (product, brand) into ``gold_product_metrics_apr``."""
    return sinks.overwrite_table(gold.product_metrics(dated_silver(spark, data_dir, APRIL)), "gold_product_metrics_apr")


GOLD_PRODUCT_METRICS_SQL = _metrics_sql("product_id, brand", DATED_SILVER_APR_SQL)


def gold_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """April revenue and conversion per category into ``gold_category_metrics_apr``."""
    return sinks.overwrite_table(
        gold.category_metrics(dated_silver(spark, data_dir, APRIL)), "gold_category_metrics_apr"
    )


GOLD_CATEGORY_METRICS_SQL = _metrics_sql("category_code", DATED_SILVER_APR_SQL)


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """April revenue, purchases and views per date into ``gold_daily_metrics_apr``."""
    return sinks.overwrite_table(gold.daily_metrics(dated_silver(spark, data_dir, APRIL)), "gold_daily_metrics_apr")


GOLD_DAILY_METRICS_SQL = _daily_sql(DATED_SILVER_APR_SQL)


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product of all event tables into ``gold.product_master``; events join it one to one."""
    rows = both_months(spark, data_dir).unionByName(events(spark, data_dir, JUNE))
    return sinks.overwrite_table(products.product_master(rows), "gold.product_master")


def _agreed_sql(column: str) -> str:
    return f"""SELECT product_id, lower(trim({column})) AS {column} FROM e WHERE trim({column}) <> '' GROUP BY product_id, lower(trim({column}))
               QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, lower(trim({column}))) = 1"""


PRODUCT_MASTER_SQL = f"""
WITH e AS (SELECT DISTINCT * EXCLUDE (received_at)
           FROM (SELECT * FROM shop_events_mar UNION ALL SELECT * FROM shop_events_apr UNION ALL SELECT * FROM shop_events_jun)),
b AS ({_agreed_sql("brand")}),
c AS ({_agreed_sql("category_code")}),
p AS (SELECT product_id, price FROM e WHERE price > 0
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, price DESC) = 1),
t AS (SELECT product_id, min(event_time) AS first_seen, max(event_time) AS last_seen FROM e GROUP BY 1)
SELECT product_id, brand, category_code, price, first_seen, last_seen
FROM t LEFT JOIN b USING (product_id) LEFT JOIN c USING (product_id) LEFT JOIN p USING (product_id)
"""


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the April bronze, silver and gold tables and counts their rows."""
    raw = spark.read.schema(EVENT_SCHEMA).parquet(table_path(data_dir, APRIL))
    return layers.publish_layers(spark, raw)


PUBLISH_LAYERS_SQL = f"""
SELECT 'bronze' AS layer, 'bronze.events' AS table_name, count(*) AS row_count FROM shop_events_apr
UNION ALL SELECT 'silver', 'silver.events_clean', count(*) FROM ({DATED_SILVER_APR_SQL})
UNION ALL SELECT 'gold', 'gold.product_metrics', count(*) FROM ({GOLD_PRODUCT_METRICS_SQL})
UNION ALL SELECT 'gold', 'gold.category_metrics', count(*) FROM ({GOLD_CATEGORY_METRICS_SQL})
UNION ALL SELECT 'gold', 'gold.daily_metrics', count(*) FROM ({GOLD_DAILY_METRICS_SQL})
"""

# ---------------------------------------------------------------- reports over both months


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date over both months: revenue, purchases, views and conversion."""
    daily = gold.daily_metrics(dated_silver(spark, data_dir, MARCH)).unionByName(
        gold.daily_metrics(dated_silver(spark, data_dir, APRIL))
    )
    return reports.daily_trend(daily)


DAILY_REVENUE_TREND_SQL = f"""
WITH d AS ({_daily_sql(DATED_SILVER_MAR_SQL)} UNION ALL {_daily_sql(DATED_SILVER_APR_SQL)}),
t AS (
  SELECT event_date, CAST(coalesce(sum(daily_revenue), 0) AS DECIMAL(32,2)) AS total_revenue,
         CAST(coalesce(sum(daily_purchases), 0) AS BIGINT) AS total_purchases,
         CAST(coalesce(sum(daily_views), 0) AS BIGINT) AS total_views
  FROM d GROUP BY event_date
)
SELECT *, coalesce(CAST((20000 * total_purchases + total_views) // NULLIF(2 * total_views, 0) AS DOUBLE) / 100.0, 0.0)
          AS conversion_rate
FROM t ORDER BY event_date
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per event type over both months' valid events, with buyers per 100 viewers."""
    silver = dated_silver(spark, data_dir, MARCH).unionByName(dated_silver(spark, data_dir, APRIL))
    return reports.funnel(silver)


PURCHASE_FUNNEL_SQL = f"""
WITH s AS ({DATED_SILVER_MAR_SQL} UNION ALL {DATED_SILVER_APR_SQL}),
c AS (SELECT event_type AS step, count(DISTINCT user_id) AS value FROM s GROUP BY event_type)
SELECT step, value,
       CASE WHEN step = 'purchase' THEN CAST((20000 * value + v.views) // NULLIF(2 * v.views, 0) AS DOUBLE) / 100.0 END
         AS conversion_rate
FROM c, (SELECT max(value) FILTER (WHERE step = 'view') AS views FROM c) v
ORDER BY CASE step WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'purchase' THEN 3 END NULLS FIRST, step NULLS FIRST
"""


def _monthly_product_metrics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    mar = sinks.overwrite_table(gold.product_metrics(dated_silver(spark, data_dir, MARCH)), "gold_product_metrics_mar")
    apr = sinks.overwrite_table(gold.product_metrics(dated_silver(spark, data_dir, APRIL)), "gold_product_metrics_apr")
    return mar, apr


def top_products_view(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Creates or replaces the stored view ``gold.top_products`` over April's product metrics."""
    gold_product_metrics(spark, data_dir)
    sinks.ensure_schema(spark, "gold.top_products")
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW gold.top_products AS
        SELECT product_id, brand, revenue, conversion_rate
        FROM gold_product_metrics_apr
        WHERE revenue > 0
        ORDER BY revenue DESC, product_id ASC NULLS LAST, brand ASC NULLS LAST
        LIMIT {int(k)}
        """
    )
    return spark.table("gold.top_products")


TOP_PRODUCTS_VIEW_SQL = f"""
SELECT * FROM ({GOLD_PRODUCT_METRICS_SQL}) WHERE revenue > 0
ORDER BY revenue DESC, product_id NULLS LAST, brand NULLS LAST LIMIT 100
"""


def top_products_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 products over both months by summed purchase revenue."""
    mar, apr = _monthly_product_metrics(spark, data_dir)
    return reports.top_products_combined(mar.unionByName(apr), 10)


TOP_PRODUCTS_COMBINED_SQL = f"""
SELECT product_id, brand, CAST(sum(revenue) AS DECIMAL(32,2)) AS total_revenue,
       avg(conversion_rate) AS avg_conversion_rate
FROM ({_metrics_sql("product_id, brand", DATED_SILVER_MAR_SQL)}
      UNION ALL {_metrics_sql("product_id, brand", DATED_SILVER_APR_SQL)})
GROUP BY product_id, brand
ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST, brand NULLS LAST LIMIT 10
"""

# ---------------------------------------------------------------- combined table and layout

SILVER_ALL = "silver_events_all"


def combine_silver_months(spark: SparkSession, data_dir: str, replace: bool = True) -> DataFrame:
    """Creates ``silver_events_all`` from both months' dated silver rows.

    Creating fails when the table exists unless ``replace`` is set.
    """
    both = dated_silver(spark, data_dir, MARCH).union(dated_silver(spark, data_dir, APRIL))
    return sinks.create_table_as(both, SILVER_ALL, replace=replace)


COMBINE_SILVER_MONTHS_SQL = f"{DATED_SILVER_MAR_SQL} UNION ALL {DATED_SILVER_APR_SQL}"


SILVER_ALL_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
SILVER_NAMED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("product_name", T.StringType())])


def partition_silver_by_date_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lays ``silver_events_all`` out in one folder per date and event type."""
    combined = combine_silver_months(spark, data_dir)
    return layout.write_partitioned(combined, new_run_dir(spark, "silver_events_all_part"))


PARTITION_SILVER_BY_DATE_TYPE_SQL = COMBINE_SILVER_MONTHS_SQL

LOOKUP_DATE = dt.date(2025, 4, 10)


def _stored_silver(spark: SparkSession, data_dir: str, form: str) -> str:
    """Folder of both months' dated silver rows, written anew only when the event tables have changed.

    ``form`` is ``plain``, ``by_day`` (a folder per date and event type) or ``clustered`` (also by user and product).
    """

    def write(folder: str) -> None:
        if form == "clustered":
            source = layout.read_layout(spark, _stored_silver(spark, data_dir, "by_day"), SILVER_ALL_SCHEMA)
            layout.write_zordered(source, folder)
            return
        both = dated_silver(spark, data_dir, MARCH).union(dated_silver(spark, data_dir, APRIL))
        layout.write_partitioned(both, folder, layout.FOLDERS if form == "by_day" else ())

    return stored_once(spark, f"silver_{form}", [table_path(data_dir, t) for t in (MARCH, APRIL)], write)


def purchase_lookup_by_day(
    spark: SparkSession,
    data_dir: str,
    event_type: str = "purchase",
    date: dt.date = LOOKUP_DATE,
    laid_out: bool = True,
) -> DataFrame:
    """One day's rows of one type from the combined silver events.

    On the laid-out folder the two equalities prune to a single folder. A second lookup on
    unchanged event tables writes nothing.
    """
    folder = _stored_silver(spark, data_dir, "by_day" if laid_out else "plain")
    table = layout.read_layout(spark, folder, SILVER_ALL_SCHEMA, layout.FOLDERS if laid_out else ())
    return clean.lookup_events(table, event_type, date)


PURCHASE_LOOKUP_BY_DAY_SQL = f"""
SELECT * FROM ({COMBINE_SILVER_MONTHS_SQL}) WHERE event_type = 'purchase' AND event_date = DATE '2025-04-10'
"""


def zorder_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacts the laid-out silver events and clusters them on user and product."""
    laid_out = partition_silver_by_date_type(spark, data_dir)
    return layout.write_zordered(laid_out, new_run_dir(spark, "silver_events_all_zorder"))


ZORDER_SILVER_SQL = COMBINE_SILVER_MONTHS_SQL


def user_product_lookup(
    spark: SparkSession, data_dir: str, user_id: int | None = None, product_id: int | None = None
) -> DataFrame:
    """One user's and one product's rows of the clustered silver events, with the files read and present.

    Only files whose range of values holds the id are read. Without an id, the middle one of all
    distinct ids is looked up.
    """
    folder = _stored_silver(spark, data_dir, "clustered")
    ranges = stored_once(
        spark, "silver_clustered_ranges", [folder], lambda to: lookup.write_file_ranges(spark, folder, ["user_id", "product_id"], to)
    )
    table = layout.read_layout(spark, folder, SILVER_ALL_SCHEMA)
    found = []
    for name, column, value in (("user", "user_id", user_id), ("product", "product_id", product_id)):
        if value is None:
            middle = reports.middle_values(table.select(column).distinct(), column)
            value = middle[0] if middle else None
        rows = lookup.rows_with_value(spark, folder, ranges, SILVER_ALL_SCHEMA, column, value)
        found.append(rows.select(F.lit(name).alias("lookup"), "*"))
    return found[0].unionByName(found[1])


def _middle_id_sql(column: str) -> str:
    return f"""
(SELECT {column} FROM (SELECT {column}, row_number() OVER (ORDER BY {column}) AS place, count(*) OVER () AS n
                       FROM (SELECT DISTINCT {column} FROM silver WHERE {column} IS NOT NULL)) WHERE place = (n + 1) // 2)
"""


#: The rows of both lookups; which files were read depends on the stored layout.
LOOKUP_ROWS_SQL = f"""
WITH silver AS ({COMBINE_SILVER_MONTHS_SQL})
SELECT 'user' AS lookup, * FROM silver WHERE user_id = {_middle_id_sql("user_id")}
UNION ALL SELECT 'product', * FROM silver WHERE product_id = {_middle_id_sql("product_id")}
"""

# ---------------------------------------------------------------- incremental and appends


def incremental_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds silver from April bronze rows in daily runs of ``received_at``.

    Each run takes the rows received since the stored mark up to the end of
    its UTC day and appends the session-and-time keys silver lacks. Silver and the mark stay
    for the next call, which takes only rows received since then.
    """
    bronze_rows = events(spark, data_dir, APRIL)
    root = state_for_growing(spark, "incremental_silver", [table_path(data_dir, APRIL)])
    mark = layers.read_watermark(spark, f"{root}/_watermark")
    new_rows = bronze_rows if mark is None else bronze_rows.where(F.col("received_at") > F.lit(mark))
    span = new_rows.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).collect()[0]
    ends = []
    if span["lo"] is not None:
        utc = dt.timezone.utc
        first = span["lo"].astimezone(utc).date()
        days = (span["hi"].astimezone(utc).date() - first).days + 1
        ends = [
            dt.datetime.combine(first + dt.timedelta(days=i + 1), dt.time(), utc) - dt.timedelta(microseconds=1)
            for i in range(days)
        ]
    elif mark is None:
        return spark.createDataFrame([], SILVER_NAMED_SCHEMA)
    silver = layers.incremental_silver_refresh(spark, bronze_rows, root, ends)
    return silver.select(*EVENT_SCHEMA.names, "product_name")


def incremental_gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies April's pending loads to the stored gold metrics and returns how each day's figures were revised."""
    root = state_for_growing(spark, "incremental_gold", [table_path(data_dir, APRIL)])
    gold_loads.apply_loads(events(spark, data_dir, APRIL), root)
    return gold_loads.revisions(spark, root, "daily").select(
        "load_date",
        "event_date",
        "new_rows",
        F.col("revenue").alias("daily_revenue"),
        F.col("purchases").alias("daily_purchases"),
        F.col("views").alias("daily_views"),
    )


INCREMENTAL_GOLD_METRICS_SQL = f"""
WITH p AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS load_date, event_date, count(*) AS new_rows,
         coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) FILTER (WHERE event_type = 'view') AS views
  FROM ({DATED_SILVER_APR_SQL}) GROUP BY 1, 2
)
SELECT load_date, event_date, new_rows, CAST(sum(revenue) OVER w AS DECIMAL(22,2)) AS daily_revenue,
       CAST(sum(purchases) OVER w AS BIGINT) AS daily_purchases, CAST(sum(views) OVER w AS BIGINT) AS daily_views
FROM p WINDOW w AS (PARTITION BY event_date ORDER BY load_date)
"""


def append_with_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tries to append the raw feed to a copy of April; the mismatch rejects it whole."""
    target = new_run_dir(spark, "append_with_schema_check") + "/events"
    sinks.overwrite_path(events(spark, data_dir, APRIL), target)
    batch = read_table(spark, data_dir, FEED)
    try:
        sinks.append_checked(batch, target, EVENT_SCHEMA)
    except sinks.SchemaMismatchError as err:
        log.warning("%s", err)
    return spark.read.schema(EVENT_SCHEMA).parquet(target)


APPEND_WITH_SCHEMA_CHECK_SQL = "SELECT * FROM shop_events_apr"


def append_sample_batch(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Appends the first ``n`` April events (by time, then receipt) to a copy of April."""
    target = new_run_dir(spark, "append_sample_batch") + "/events"
    apr = events(spark, data_dir, APRIL)
    sinks.overwrite_path(apr, target)
    batch = clean.take_batch(apr, ["event_time", "received_at"], n)
    return sinks.append_checked(batch, target, EVENT_SCHEMA)


def ingest_feed_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the May feed into ``feed_events`` and quarantines bad lines in ``feed_quarantine``."""
    lines = read_table(spark, data_dir, FEED)
    valid, bad = feed.parse_feed(lines)
    sinks.overwrite_table(bad, "feed_quarantine")
    return sinks.overwrite_table(valid, "feed_events")


INGEST_FEED_WITH_QUARANTINE_SQL = r"""
WITH t AS (
  SELECT source_file, line_number,
         trim(event_time) AS et, trim(product_id) AS pid, trim(price) AS pr, trim(user_id) AS uid,
         event_type, category_code, brand, user_session, price, user_id
  FROM feed_lines
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
              AND CAST(substr(et, 18, 2) AS INTEGER) < 60
         THEN timezone('UTC', try_strptime(substr(et, 1, 19), '%Y-%m-%d %H:%M:%S')) END AS ts,
    CASE WHEN regexp_full_match(pid, '-?[0-9]+') THEN TRY_CAST(pid AS BIGINT) END AS pid_n,
    CASE WHEN regexp_full_match(pr, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(pr AS DECIMAL(12,2)) END AS pr_n,
    CASE WHEN regexp_full_match(uid, '-?[0-9]+') THEN TRY_CAST(uid AS BIGINT) END AS uid_n
  FROM t
)
SELECT source_file, line_number, ts AS event_time,
       CASE WHEN trim(event_type) <> '' THEN event_type END AS event_type,
       pid_n AS product_id,
       CASE WHEN trim(category_code) <> '' THEN category_code END AS category_code,
       CASE WHEN trim(brand) <> '' THEN brand END AS brand,
       pr_n AS price, uid_n AS user_id,
       CASE WHEN trim(user_session) <> '' THEN user_session END AS user_session
FROM p
WHERE ts IS NOT NULL AND pid_n IS NOT NULL
  AND (coalesce(pr, '') = '' OR pr_n IS NOT NULL)
  AND (coalesce(uid, '') = '' OR uid_n IS NOT NULL)
"""
