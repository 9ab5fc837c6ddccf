"""Session, price and active-user operators against plain computations on small events made up here.

Blocks and slices are set so small that every session, user and product is cut several times.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicklake.operators import prices, sketches
from clicklake.schema import EVENT_SCHEMA

START = 1_740_787_200


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    made = []
    for i in range(700):
        second = rng.choice((rng.randrange(400), 100 + i // 4, rng.randrange(100_000)))
        session = rng.choice(("bot", "bot", "a", "b", "c", f"s{rng.randrange(60)}", None))
        user = {"bot": 1, "a": 1, "b": None}.get(session, rng.choice((1, 2, 3, None)))
        price = rng.choice((None, 0, -1, 2, 3, 4))
        made.append((START + second, rng.choice(("view", "cart", "purchase", "View")), rng.randrange(25), price, user, session))
    return [*made, *made[:40]]


@pytest.fixture(scope="module")
def events(spark, rows):
    raw = spark.createDataFrame(rows, "at long, event_type string, product_id long, price int, user_id long, user_session string")
    made = raw.withColumns({"event_time": F.timestamp_seconds("at"), "received_at": F.timestamp_seconds(F.col("at") + F.floor(F.rand(1) * 3))})
    return made.select(*(F.col(f.name).cast(f.dataType) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA)).cache()


@pytest.mark.parametrize("slice_seconds", [5, 3600, 10**7])
def test_prices_as_of_the_event(events, rows, slice_seconds):
    expected = Counter()
    for at, kind, product, price, user, session in rows:
        known = (at, price) if price is not None and price > 0 else max(
            ((r[0], r[3]) for r in rows if r[2] == product and r[0] <= at and (r[3] or 0) > 0), default=(None, None)
        )
        expected[at, kind, product, price, user, session, *known] += 1
    found = prices.repair_prices(events, slice_seconds)
    assert found.columns == [*events.columns, "known_price", "priced_at"]
    columns = ["event_type", "product_id", "price", "user_id", "user_session", F.unix_seconds("priced_at"), "known_price"]
    assert Counter(tuple(r) for r in found.select(F.unix_seconds("event_time"), *columns).collect()) == expected


def test_active_users_come_near_with_small_sketches(spark):
    day = dt.date(2025, 3, 1)
    made = spark.range(60_000).selectExpr(
        "id % 30000 AS user_id", f"timestamp_seconds({START} + 86400 * (id div 20000) + id % 86400) AS event_time"
    )
    stored = sketches.daily_user_sketches(made.unionByName(made.limit(500)), 12)
    assert stored.agg(F.max(F.length("users"))).first()[0] < 2**12 * 8 * 2
    exact = defaultdict(set)
    for i in range(60_000):
        exact[day + dt.timedelta(i // 20_000)].add(i % 30_000)
    asked = [(day + dt.timedelta(i), days) for i in range(-1, 5) for days in (1, 2, 3)]
    ranges = spark.createDataFrame(asked, "last_date date, days int")
    found = {(r[0], r[1]): r[2:] for r in sketches.active_users(stored, ranges, 12).collect()}
    assert set(found) == set(asked)
    for last, days in asked:
        now, before = (set().union(*(exact[last - dt.timedelta(i)] for i in range(a, a + days))) for a in (0, days))
        active, returning = found[last, days]
        assert abs(active - len(now)) <= 0.05 * len(now) + 1
        assert abs(returning - len(now & before)) <= 0.05 * len(now | before) + 1
