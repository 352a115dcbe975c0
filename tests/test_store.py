"""Stored tables while several jobs read and write them."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapline.plans import jobs
from tapline.sources.store import TableStore


def test_readers_keep_the_version_they_opened(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.overwrite(spark.range(3), "com.numbers")
    second = store.overwrite(spark.range(5), "com.numbers")
    assert (first.count(), second.count(), store.read("com.numbers").count()) == (3, 5, 5)


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.overwrite(spark.range(3), "com.numbers")
    spark.range(9).write.parquet(f"{tmp_path}/_versions/com/numbers/99999999999999999999-stopped")
    assert store.read("com.numbers").count() == 3


@pytest.mark.parametrize("turn", [1, 2])
def test_jobs_that_share_tables_run_at_the_same_time(spark, data_dir, turn):
    names = ["fact_sales", "fact_sales_rejects", "flat_sales", "customer_locations", "postal_enrichment", "dim_address", "refined_model_build"]
    run = lambda name: sorted(map(repr, getattr(jobs, f"run_{name}")(spark, f"{data_dir}/sf0.001").collect()))
    alone = {name: run(name) for name in names} if turn == 1 else {}
    with ThreadPoolExecutor(len(names)) as pool:
        together = dict(zip(names, pool.map(run, names)))
    assert all(together.values())
    assert turn == 2 or together == alone
