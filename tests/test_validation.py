"""Goal validation and postal reply decoding on rows built by the test.

The goal rows and lookup replies are made up for the test.
"""

import datetime as dt

import pytest

from tapline.operators import cleaning, enrichment
from tapline.operators.cleaning import GoalConflictError
from tapline.sources.tables import GOALS_SCHEMA, RESPONSES_SCHEMA, SALES_SCHEMA


def test_goal_validation_reports_each_problem(spark):
    goals = spark.createDataFrame(
        [
            ("Alpha", "900", "2024"),
            ("Alpha", "900", "2024"),
            ("Alpha", " 900.0 ", "2025"),
            ("Beta", "1,5", "2024"),
            ("Beta", "10", "24"),
            ("Gamma", "10", "2024"),
            ("Gamma", "11", "2024"),
            ("gamma", "12", "2024"),
            ("Delta", None, "2024"),
        ],
        GOALS_SCHEMA,
    )
    report = {(r.brand_desc, r.goal, r.year): (r.problem, r.copies) for r in cleaning.goal_validation(goals).collect()}
    assert report == {
        ("Alpha", "900", "2024"): ("repeated_row", 2),
        ("Beta", "1,5", "2024"): ("bad_goal", 1),
        ("Beta", "10", "24"): ("bad_year", 1),
        ("Gamma", "10", "2024"): ("conflicting_goal", 1),
        ("Gamma", "11", "2024"): ("conflicting_goal", 1),
        ("Delta", None, "2024"): ("bad_goal", 1),
    }
    with pytest.raises(GoalConflictError, match="^1 brand goals conflict, among them: "):
        cleaning.assert_no_goal_conflicts(goals)


def test_equal_goals_written_differently_do_not_conflict(spark):
    goals = spark.createDataFrame([("Alpha", "900", "2024"), ("Alpha", "900.0", "2024")], GOALS_SCHEMA)
    assert cleaning.assert_no_goal_conflicts(goals) == 1
    assert cleaning.goal_validation(goals).count() == 0


def test_reply_statuses(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    replies = spark.createDataFrame(
        [
            ("00000001", t0, 200, '{"localidade": "S\\u00e3o Jo\\u00e3o", "uf": "SP"}'),
            ("00000002", t0, 200, '{"erro": true}'),
            ("00000003", t0, 200, "<html>oops</html>"),
            ("00000004", t0, 404, "<html>Erro 404</html>"),
            ("00000005", t0, None, None),
            ("00000006", t0, None, None),
            ("00000006", t1, 200, '{"localidade": "Retry", "uf": "RT"}'),
            ("00000007", t0, 200, '{"uf": "NT"}'),
        ],
        RESPONSES_SCHEMA,
    )
    sales = spark.createDataFrame(
        [("f", i, 1, code, "2024-01-01", 1, True, "6", "can", 1, "A", None, t0)
         for i, code in enumerate(["0000000-1", "00000002", "3", "00000003", "00000004", "00000005",
                                   "00000006", "00000007", "00000008", None])],
        SALES_SCHEMA,
    )
    resolved = enrichment.resolved_replies(replies)
    rows = {r.postal_key: (r.lookup_status, r.city, r.state) for r in enrichment.postal_enrichment(sales, resolved).collect()}
    assert rows == {
        "00000001": ("ok", "São João", "SP"),
        "00000002": ("not_found", None, None),
        "00000003": ("bad_body", None, None),
        "00000004": ("http_error", None, None),
        "00000005": ("failed", None, None),
        "00000006": ("ok", "Retry", "RT"),
        "00000007": ("ok", None, "NT"),
        "00000008": ("missing", None, None),
    }
    flat = enrichment.attach_places(sales.withColumn("postal_key", sales.postal_code), resolved)
    assert flat.count() == sales.count()
