"""Profiles checked against independent SQL, and the estimates against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from tests.oracle import assert_matches, duck
from tillflow.plans import profiles
from tillflow.plans import profiles_sql as sql
from tillflow.plans.reports_sql import CLEAN_TRANSACTIONS, SALES_WITH_PRODUCTS

CASES = [
    (profiles.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE),
    (profiles.date_pattern_profile, sql.DATE_PATTERN_PROFILE),
    (profiles.ambiguous_dates, sql.AMBIGUOUS_DATES),
    (profiles.conflicting_transaction_ids, sql.CONFLICTING_TRANSACTION_IDS),
    (profiles.dimension_key_conflicts, sql.DIMENSION_KEY_CONFLICTS),
    (profiles.orphan_sales_report, sql.ORPHAN_SALES_REPORT),
    (profiles.load_audit_by_file, sql.LOAD_AUDIT_BY_FILE),
    (profiles.late_revenue_restatement, sql.LATE_REVENUE_RESTATEMENT),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, data_dir, scale, query, expected):
    folder = os.path.join(data_dir, scale)
    assert_matches(query(spark, folder), folder, expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_products_estimate_within_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r["store_id"]: r["distinct_products"]
           for r in profiles.approx_distinct_products_by_store(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        f"SELECT store_id, COUNT(DISTINCT product_id) FROM ({CLEAN_TRANSACTIONS}) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.08 * n, 1), (k, got[k], n)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_price_quantiles_within_rank_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r["category"]: r for r in profiles.approx_price_quantiles_by_category(spark, folder).collect()}
    prices = {}
    for cat, price in duck(folder).execute(
            f"SELECT category, price FROM ({SALES_WITH_PRODUCTS}) WHERE price IS NOT NULL").fetchall():
        prices.setdefault(cat, []).append(price)
    assert set(got) == set(prices)
    for cat, vals in prices.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["prices"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = got[cat][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (cat, name, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (cat, name)
