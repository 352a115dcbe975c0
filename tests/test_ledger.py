"""The postings ledger. The sales are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from tapline.plans import ledger
from tapline.sources.store import TableStore

SALES = "brand_id long, sale_date date, loaded_at timestamp, amount decimal(18,2)"


def sales(spark, months, amount="2.50"):
    rows = [(1, dt.date(2024, 1, 5), dt.datetime(2024, month, 9), Decimal(amount)) for month in months for _ in range(month)]
    return spark.createDataFrame([*rows, (None, dt.date(2024, 1, 5), dt.datetime(2024, 1, 1), None), (2, dt.date(2024, 2, 1), dt.datetime(2024, 1, 31), None)], SALES)


def rows(store):
    return sorted(tuple(r) for r in ledger.posted_ledger(store).collect())


JANUARY = [("2024-01", "2024-01", 1, 1, 2.5, 2.5), ("2024-01", "2024-02", 2, 1, 0.0, 0.0)]


def test_months_are_added_once_and_never_changed(spark, store):
    ledger.post_months(store, sales(spark, [1]))
    assert rows(store) == JANUARY
    ledger.post_months(store, sales(spark, [1, 2], "3.00"))  # January's file has other amounts now
    later = [*JANUARY, ("2024-02", "2024-01", 1, 2, 6.0, 8.5)]
    assert rows(store) == later
    ledger.post_months(store, sales(spark, [1, 2], "9.00"))
    assert rows(store) == later


def test_a_stop_before_the_month_is_listed_neither_loses_nor_doubles(spark, store, monkeypatch):
    write = TableStore.insert_partitions

    def stopping(self, df, name, *rest):
        if name == ledger.POSTED_TABLE:
            raise RuntimeError("stopped")
        return write(self, df, name, *rest)

    ledger.post_months(store, sales(spark, [1]))
    monkeypatch.setattr(TableStore, "insert_partitions", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        ledger.post_months(store, sales(spark, [1, 2]))
    monkeypatch.undo()
    assert rows(store) == JANUARY
    ledger.post_months(store, sales(spark, [1, 2]))
    assert rows(store) == [*JANUARY, ("2024-02", "2024-01", 1, 2, 5.0, 7.5)]


def test_columns_of_another_type_are_refused(spark, store):
    ledger.post_months(store, sales(spark, [1]))
    wrong = ledger.month_postings(sales(spark, [2])).withColumn("lines", ledger.F.col("lines").cast("string"))
    with pytest.raises(TypeError, match="lines"):
        store.insert_partitions(wrong, ledger.LEDGER_TABLE, ledger.LEDGER_DDL, ["posting"])
    assert rows(store) == JANUARY
