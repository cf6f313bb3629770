"""Stitched events, spread revenue and baskets, with one visitor, customer or basket far larger than all others."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tidepool.plans import baskets, journeys

draw = random.Random(4)
START = dt.datetime(2024, 1, 1)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_one_visitor_may_hold_most_events(spark):
    events = [(i, "busy" if i % 10 else f"v{i % 7}", at(draw.randrange(0, 6000, 30)), 5 + i // 300 if draw.random() < 0.01 else None)
              for i in range(1500)] + [(9001, "none", START, None), (9002, "early", at(1), 1), (9003, "early", at(2), None)]
    found = journeys.stitch_anonymous_events(spark.createDataFrame(
        events, "touch_id LONG, anonymous_id STRING, event_time TIMESTAMP_NTZ, customer_id LONG").repartition(7)).collect()
    expected = {}
    for visitor in {e[1] for e in events}:
        line = sorted((e for e in events if e[1] == visitor), key=lambda e: (e[2], e[0]))
        for i, (touch, _, _, own) in enumerate(line):
            later = next((e[3] for e in line[i + 1:] if e[3]), None)
            earlier = next((e[3] for e in reversed(line[:i]) if e[3]), None)
            by = "given" if own else "later" if later else "earlier" if earlier else "none"
            expected[touch] = (own or later or earlier, by)
    assert {r.touch_id: (r.resolved_customer_id, r.resolved_by) for r in found} == expected and len(found) == len(events)
    assert {by for _, by in expected.values()} == {"given", "later", "earlier", "none"}


def test_revenue_is_spread_over_the_touches_of_seven_days(spark):
    touches = [(i, 42 if i % 3 else i % 9, draw.choice([1, 2, 9999, None]), at(draw.randrange(0, 30000, 60))) for i in range(900)]
    bought = [(i, 42 if i % 2 else i % 9, "completed" if i % 5 else "pending", at(draw.randrange(0, 40000, 60)),
               None if i % 11 == 0 else i) for i in range(120)] + [(500, None, "completed", START, 1)]
    week = dt.timedelta(days=7)
    touches += [(901, 77, 1, at(0)), (902, 77, 1, at(0) + week), (903, 77, 2, at(0) - dt.timedelta(microseconds=1))]
    bought.append((501, 77, "completed", at(0) + week, 10))  # both ends of the range count
    found = journeys.linear_attribution(
        spark.createDataFrame(bought, "purchase_id LONG, customer_id LONG, status STRING, ordered_at TIMESTAMP_NTZ, total_amount INT"),
        spark.createDataFrame(touches, "touch_id LONG, customer_id LONG, campaign_id LONG, event_time TIMESTAMP_NTZ")).collect()
    expected, credit = {}, Counter()
    for purchase, customer, status, ordered, _ in bought:
        if status == "completed" and customer is not None:
            seen = Counter(t[2] for t in touches if t[1] == customer and t[2] and ordered - week <= t[3] <= ordered)
            expected |= {(purchase, c): (n, seen.total()) for c, n in seen.items()} or {(purchase, None): (0, 0)}
    assert {(r.purchase_id, r.campaign_id): (r.touches, r.purchase_touches) for r in found} == expected
    for r in found:
        credit[r.purchase_id] += r.credit or 0
    assert all(abs(credit[p] - (total or 0)) < 1e-9 for p, _, _, _, total in bought if p in credit)
    assert expected[501, 1] == (2, 2)


def test_pairs_of_a_very_large_basket_are_whole(spark):
    lines = [[(f"s{draw.randrange(12)}", draw.randrange(3)) for _ in range(draw.randrange(6))] for _ in range(60)]
    lines += [[(f"s{i}", 1) for i in range(40)], [("common", 1), (None, 1), ("s1", 2), ("s1", 1)], []]
    current = spark.createDataFrame([(i, "completed" if i else "refunded", row) for i, row in enumerate(lines)],
                                    "purchase_id LONG, status STRING, lines ARRAY<STRUCT<sku STRING, qty INT>>")
    bought = [{sku for sku, qty in row if sku and qty > 0} for row in lines[1:]]
    together = Counter(pair for basket in bought for pair in permutations(basket, 2))
    found = baskets.product_pairs(baskets.bought_products(current), piece=7)
    assert {(r.sku, r.companion_sku): r.together for r in found.collect()} == together
    top = baskets.frequently_bought_together(baskets.bought_products(current)).where(F.col("sku") == "s1").collect()
    best = sorted(((-n, b) for (a, b), n in together.items() if a == "s1"))[:5]
    assert [(-r.together, r.companion_sku) for r in sorted(top, key=lambda r: r["rank"])] == best
