"""Customer targets, material attributes and recovered sale days. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from tapline.operators.cleaning import sale_date_recovery
from tapline.operators.masters import material_master
from tapline.operators.targets import customer_year_targets, target_of

TYPED = "customer_id long, brand_id long, material_id long, brand_desc string, sale_date date, year int, amount decimal(18,2)"


def test_targets_follow_the_sales_of_the_year_before(spark):
    sale = lambda customer, year, amount, brand="A": (customer, 1, 1, brand, dt.date(year, 5, 1), year, amount and Decimal(amount))
    sales = [sale(1, 2022, "10.00"), sale(1, 2022, "20.00"), sale(2, 2022, "60.00"), sale(3, 2022, "-5.00"), sale(4, 2022, None), sale(5, 2023, "9.00")]
    sales += [sale(1, 2023, "50.00"), sale(6, 2022, "1.00", "Z"), sale(7, 2022, "1.00", None), (None, 1, 1, "A", dt.date(2022, 1, 1), 2022, Decimal(9))]
    goals = [("A", 2023, Decimal(100)), ("A", 2024, Decimal(0)), ("B", 2023, Decimal(7))]
    found = customer_year_targets(spark.createDataFrame(sales, TYPED), spark.createDataFrame(goals, "brand_desc string, year int, goal_exact decimal(38,10)"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "A", 2023, 30.0, 33.33, 50.0, 1.5),
        (1, "A", 2024, 50.0, 0.0, 0.0, None),
        (2, "A", 2023, 60.0, 66.67, 0.0, 0.0),
        (5, "A", 2024, 9.0, 0.0, 0.0, None),
    ]


def test_targets_are_exact_before_rounding():
    assert target_of(Decimal("0.03"), Decimal(1), Decimal(2), Decimal(0)) == (0.02, 0.0)
    assert target_of(Decimal("-0.01"), Decimal(1), Decimal(2), Decimal(1)) == (-0.01, -200.0)
    assert target_of(Decimal(10) ** 25, Decimal(10) ** 20, Decimal(10) ** 20, Decimal(10) ** 25) == (1e25, 1.0)


def test_materials_get_their_most_frequent_attributes(spark):
    rows = [(1, " Can", "6", 5), (1, "can ", "x", 4), (1, "BOX", "12", None), (1, "N/A", None, None), (2, None, "", None), (None, "can", "6", 1)]
    sales = spark.createDataFrame(rows, "material_id long, material_type string, material_packaging string, brand_id long")
    assert sorted(tuple(r) for r in material_master(sales).collect()) == [(1, "can", 6, 4), (2, None, None, None)]


DAYS = {
    "2023-05-01": "read",
    None: "read",
    " 2023-5-1 ": dt.date(2023, 5, 1),
    "2023-05-01T10:20": dt.date(2023, 5, 1),
    "03.04.23 10:20:30": dt.date(2023, 4, 3),
    "12-25-2022": dt.date(2022, 12, 25),
    "43101": dt.date(2018, 1, 1),
    "43100": None,
    "2023-06-02 00:00": None,
    "2023-06-01 00:00": dt.date(2023, 6, 1),
    "31/02/2023": None,
    "1/2-2023": None,
    "soon": None,
    "": None,
}


def test_days_in_other_forms_are_recovered(spark):
    loaded = dt.datetime(2023, 6, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("f", n, text, Decimal(1), loaded) for n, text in enumerate(DAYS)]
    found = sale_date_recovery(spark.createDataFrame(rows, "source_file string, row_num int, doc_date string, amount decimal(18,2), loaded_at timestamp"), dt.date(2018, 1, 1))
    assert {r.doc_date: r.recovered_date for r in found.collect()} == {text: day for text, day in DAYS.items() if day != "read"}
