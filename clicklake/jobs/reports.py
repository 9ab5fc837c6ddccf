"""Report queries over the monthly event tables.

Each ``*_SQL`` constant states, in DuckDB SQL over the stored tables, what
the query of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.jobs.common import APRIL, MARCH, both_months, events
from clicklake.operators import clean, joins, reports, sketches, windows

# ---------------------------------------------------------------- March


def category_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per March category, the count of each funnel event type (NULL when none)."""
    return reports.category_event_pivot(events(spark, data_dir, MARCH))


CATEGORY_EVENT_PIVOT_SQL = """
SELECT category_code,
       CAST(NULLIF(count(*) FILTER (WHERE event_type = 'view'), 0) AS BIGINT) AS "view",
       CAST(NULLIF(count(*) FILTER (WHERE event_type = 'cart'), 0) AS BIGINT) AS cart,
       CAST(NULLIF(count(*) FILTER (WHERE event_type = 'remove_from_cart'), 0) AS BIGINT) AS remove_from_cart,
       CAST(NULLIF(count(*) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase
FROM shop_events_mar WHERE category_code IS NOT NULL GROUP BY category_code
"""


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """March categories with purchases per hundred views, best first."""
    return reports.category_conversion(reports.category_event_pivot(events(spark, data_dir, MARCH)))


CATEGORY_CONVERSION_SQL = f"""
SELECT *, CAST((20000 * purchase + "view") // (2 * "view") AS DOUBLE) / 100.0 AS conversion_rate
FROM ({CATEGORY_EVENT_PIVOT_SQL})
ORDER BY conversion_rate DESC NULLS LAST, category_code
"""


def top_converting_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five March categories with the highest conversion rate."""
    return reports.top_converting_categories(events(spark, data_dir, MARCH), 5)


TOP_CONVERTING_CATEGORIES_SQL = CATEGORY_CONVERSION_SQL + " LIMIT 5"


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension of March: distinct (product, category, brand)."""
    return joins.distinct_products(events(spark, data_dir, MARCH))


DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT product_id, category_code, brand FROM shop_events_mar"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension of March, the missing user included once."""
    return joins.distinct_users(events(spark, data_dir, MARCH))


DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM shop_events_mar"


def join_events_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """March events joined to March's product dimension (rows multiply)."""
    mar = events(spark, data_dir, MARCH)
    return joins.join_products(mar, joins.distinct_products(mar))


JOIN_EVENTS_PRODUCTS_SQL = """
SELECT e.*, d.category_code AS dim_category_code, d.brand AS dim_brand
FROM shop_events_mar e
JOIN (SELECT DISTINCT product_id, category_code, brand FROM shop_events_mar) d USING (product_id)
"""


def top_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five March products by purchase revenue, named by category leaf."""
    return reports.top_purchased_products(events(spark, data_dir, MARCH), 5)


TOP_PURCHASED_PRODUCTS_SQL = """
SELECT product_id, coalesce(string_split(category_code, '.')[-1], 'Other') AS product_name,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue
FROM shop_events_mar WHERE event_type = 'purchase'
GROUP BY 1, 2 ORDER BY revenue DESC NULLS LAST, product_id, product_name LIMIT 5
"""


def running_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each March event with its user's running event count."""
    return windows.running_event_count(events(spark, data_dir, MARCH))


RUNNING_EVENT_COUNT_SQL = """
SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_time
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_events
FROM shop_events_mar
"""


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each March event with its user's running price sum over every type."""
    return windows.running_spend(events(spark, data_dir, MARCH))


RUNNING_SPEND_SQL = """
SELECT *, CAST(sum(price) OVER (PARTITION BY user_id ORDER BY event_time
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total_spend
FROM shop_events_mar
"""

# ---------------------------------------------------------------- April


def join_events_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """April events marked by whether their user was seen in March."""
    return joins.join_users(events(spark, data_dir, APRIL), events(spark, data_dir, MARCH))


JOIN_EVENTS_USERS_SQL = """
SELECT a.*, (m.user_id IS NOT NULL) AS returning_user
FROM shop_events_apr a
LEFT JOIN (SELECT DISTINCT user_id FROM shop_events_mar WHERE user_id IS NOT NULL) m USING (user_id)
"""


def full_join_events_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """April events full-outer-joined to March's product dimension."""
    mar = events(spark, data_dir, MARCH)
    return joins.join_products_full(events(spark, data_dir, APRIL), joins.distinct_products(mar))


FULL_JOIN_EVENTS_PRODUCTS_SQL = """
SELECT coalesce(a.product_id, d.product_id) AS product_id, a.event_time, a.event_type,
       a.category_code, a.brand, a.price, a.user_id, a.user_session, a.received_at,
       d.category_code AS dim_category_code, d.brand AS dim_brand
FROM shop_events_apr a
FULL JOIN (SELECT DISTINCT product_id, category_code, brand FROM shop_events_mar) d
  ON a.product_id = d.product_id
"""


def dedup_events_user_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """April events, one row per (user, event time), NULL users equal."""
    return clean.dedup_events(events(spark, data_dir, APRIL), ["user_id", "event_time"])


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of April events."""
    return reports.profile_events(events(spark, data_dir, APRIL))


EVENT_PROFILE_SQL = """
SELECT count(*) AS total_events, count(DISTINCT brand) AS distinct_brands,
       count(DISTINCT product_id) AS distinct_products,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price
FROM shop_events_apr
"""


def event_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """April count and mean price per event type, most frequent first."""
    return reports.event_type_stats(events(spark, data_dir, APRIL))


EVENT_TYPE_STATS_SQL = """
SELECT event_type, count(*) AS event_count, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM shop_events_apr GROUP BY event_type ORDER BY event_count DESC, event_type NULLS LAST
"""


def weekend_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """April mean price on weekdays and weekends, and the weekend's difference."""
    return reports.weekend_price_gap(events(spark, data_dir, APRIL))


WEEKEND_PRICE_GAP_SQL = """
WITH t AS (
  SELECT price, dayofweek(timezone('UTC', event_time)) IN (0, 6) AS weekend FROM shop_events_apr
), m AS (
  SELECT CAST(sum(price) FILTER (WHERE NOT weekend) AS DOUBLE) / NULLIF(count(price) FILTER (WHERE NOT weekend), 0) AS weekday_avg,
         CAST(sum(price) FILTER (WHERE weekend) AS DOUBLE) / NULLIF(count(price) FILTER (WHERE weekend), 0) AS weekend_avg
  FROM t
)
SELECT weekday_avg, weekend_avg,
       CASE WHEN weekday_avg <> 0 THEN (weekend_avg - weekday_avg) / weekday_avg * 100.0 END AS percent_diff
FROM m
"""


def product_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per April product: event count and mean non-NULL price."""
    return reports.product_stats(events(spark, data_dir, APRIL))


PRODUCT_EVENT_STATS_SQL = """
SELECT product_id, count(*) AS event_count, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM shop_events_apr GROUP BY product_id
"""


def popularity_price_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of an April product's event count and mean price."""
    return reports.popularity_price_corr(reports.product_stats(events(spark, data_dir, APRIL)))


POPULARITY_PRICE_CORR_SQL = f"""
SELECT CASE WHEN stddev_samp(CAST(event_count AS DOUBLE)) * stddev_samp(avg_price) <> 0
            THEN covar_samp(CAST(event_count AS DOUBLE), avg_price)
                 / (stddev_samp(CAST(event_count AS DOUBLE)) * stddev_samp(avg_price)) END AS corr
FROM ({PRODUCT_EVENT_STATS_SQL}) WHERE avg_price IS NOT NULL
"""


def count_price_above(spark: SparkSession, data_dir: str, threshold: float = 100) -> DataFrame:
    """Number of April events priced strictly above ``threshold``."""
    return reports.count_price_above(events(spark, data_dir, APRIL), threshold)


COUNT_PRICE_ABOVE_SQL = "SELECT count(*) FILTER (WHERE price > 100) AS n FROM shop_events_apr"


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of April events per stored event type."""
    return reports.count_by_event_type(events(spark, data_dir, APRIL))


EVENT_TYPE_COUNTS_SQL = 'SELECT event_type, count(*) AS "count" FROM shop_events_apr GROUP BY event_type'


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five April brands with the most events; NULL brand competes."""
    return reports.top_brands(events(spark, data_dir, APRIL), 5)


TOP_BRANDS_SQL = """
SELECT brand, count(*) AS "count" FROM shop_events_apr GROUP BY brand
ORDER BY "count" DESC, brand NULLS LAST LIMIT 5
"""


def approx_median_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median positive price per April category."""
    return sketches.approx_median_price(events(spark, data_dir, APRIL))


# ---------------------------------------------------------------- both months


def approx_distinct_users_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per event type over both months."""
    return sketches.approx_distinct_users(both_months(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and event type over both months: events by how late they arrived."""
    return reports.late_arrivals(both_months(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
         epoch_us(received_at) - epoch_us(event_time) AS late
  FROM (SELECT * FROM shop_events_mar UNION ALL SELECT * FROM shop_events_apr)
)
SELECT event_date, event_type, count(*) AS events,
       count(*) FILTER (WHERE late < 60000000) AS under_1m,
       count(*) FILTER (WHERE late >= 60000000 AND late < 3600000000) AS under_1h,
       count(*) FILTER (WHERE late >= 3600000000 AND late < 21600000000) AS under_6h,
       count(*) FILTER (WHERE late >= 21600000000 AND late < 172800000000) AS under_48h,
       count(*) FILTER (WHERE late >= 172800000000) AS over_48h
FROM e GROUP BY event_date, event_type
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week."""
    return reports.weekly_retention(both_months(spark, data_dir))


WEEKLY_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week
  FROM (SELECT * FROM shop_events_mar UNION ALL SELECT * FROM shop_events_apr) WHERE user_id IS NOT NULL
), c AS (SELECT week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM a),
n AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS active_users FROM c GROUP BY ALL)
SELECT *, active_users * 100.0::DOUBLE / max(active_users) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY cohort_week)
       AS retention_rate
FROM n
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products still in the cart when their session ends, as the basis for reminders."""
    return reports.abandoned_carts(both_months(spark, data_dir))


ABANDONED_CARTS_SQL = """
WITH e AS (
  SELECT * FROM (SELECT * FROM shop_events_mar UNION ALL SELECT * FROM shop_events_apr)
  WHERE user_session IS NOT NULL AND event_type IN ('cart', 'remove_from_cart', 'purchase')
), l AS (
  SELECT user_session, product_id, max(event_time) FILTER (WHERE event_type = 'cart') AS carted_at,
         max(event_time) FILTER (WHERE event_type <> 'cart') AS left_at,
         min(user_id) FILTER (WHERE event_type = 'cart') AS user_id
  FROM e GROUP BY user_session, product_id
)
SELECT l.user_session, l.product_id, l.user_id, l.carted_at,
       (SELECT max(price) FROM e WHERE e.user_session = l.user_session AND e.product_id = l.product_id
          AND e.event_type = 'cart' AND e.event_time = l.carted_at) AS price
FROM l WHERE carted_at IS NOT NULL AND (left_at IS NULL OR left_at < carted_at)
"""
