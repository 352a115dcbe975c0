"""Address periods and backfilled places against plain Python. The sales are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from tapline.operators.places import customer_address_history, sales_location_backfill

SALES = "source_file string, row_num int, customer_id long, brand_id long, material_id long, postal_key string, sale_date date, amount decimal(18,2)"
FIRST = dt.date(2018, 1, 1)


def made_up(rng):
    day = lambda: rng.choice([None, dt.date(2017, 12, 31), *(FIRST + dt.timedelta(days=rng.randrange(60)) for _ in range(12))])
    return [("f", i, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([1] * 9 + [None]), 5, rng.choice([None, "A", "A", "B", "C"]) if i % 7 else None, day(), Decimal(f"{i}.00")) for i in range(400)] + [("f", 900, 77, 1, 5, None, FIRST, None)] * 2


def periods_of(rows):
    counts = {}
    for _, _, customer, _, _, key, day, _ in rows:
        if customer is not None and key and day and day >= FIRST:
            counts.setdefault(customer, {}).setdefault(day, Counter())[key] += 1
    periods = []
    for customer, days in counts.items():
        own = []
        for day in sorted(days):
            key = min(days[day], key=lambda k: (-days[day][k], k))
            if not own or own[-1][1] != key:
                if own:
                    own[-1][3] = day - dt.timedelta(days=1)
                own.append([customer, key, day, None])
        periods += map(tuple, own)
    return periods


def test_periods_and_places(spark):
    rows = made_up(random.Random(4))
    typed = spark.createDataFrame(rows, SALES)
    periods = periods_of(rows)
    assert sorted(map(str, map(tuple, customer_address_history(typed).collect()))) == sorted(map(str, periods))
    lookup = spark.createDataFrame([("A", "Northtown", "NT"), ("B", None, None)], "postal_key string, city string, state string")
    expected = []
    for file, number, customer, brand, _, key, day, amount in rows:
        if None in (customer, brand, day) or key or day < FIRST:
            continue
        own = sorted((p for p in periods if p[0] == customer), key=lambda p: p[2])
        inside = [p[1] for p in own if p[2] <= day <= (p[3] or dt.date.max)] or [p[1] for p in own[:1]] or [None]
        expected.append((file, number, customer, day, amount, inside[0], *(("Northtown", "NT") if inside[0] == "A" else (None, None))))
    found = sales_location_backfill(typed, lookup).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert len(found) > 20


def test_empty_sales(spark):
    typed = spark.createDataFrame([], SALES)
    assert customer_address_history(typed).count() == 0
