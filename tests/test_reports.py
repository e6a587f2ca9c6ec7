"""Retail reports checked against independent SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches
from tillflow.plans import reports
from tillflow.plans import reports_sql as sql

CASES = [
    (reports.clean_transactions, sql.CLEAN_TRANSACTIONS),
    (reports.clean_products, sql.CLEAN_PRODUCTS),
    (reports.clean_stores, sql.CLEAN_STORES),
    (reports.sales_with_products, sql.SALES_WITH_PRODUCTS),
    (reports.enriched_sales, sql.ENRICHED_SALES),
    (reports.enriched_sales_priced, sql.ENRICHED_SALES_PRICED),
    (reports.revenue_by_store_category, sql.REVENUE_BY_STORE_CATEGORY),
    (reports.monthly_quantity_by_category, sql.MONTHLY_QUANTITY_BY_CATEGORY),
    (reports.price_band_mix, sql.PRICE_BAND_MIX),
    (reports.price_category, sql.PRICE_CATEGORY),
    (reports.calendar_parts, sql.CALENDAR_PARTS),
    (reports.standardize_dates, sql.STANDARDIZE_DATES),
    (reports.enforce_schema_query, sql.ENFORCE_SCHEMA),
    (reports.dedup_rows_query, sql.DEDUP_ROWS),
    (reports.dedup_by_key_query, sql.DEDUP_BY_KEY),
    (reports.dedup_by_key_counted_query, sql.DEDUP_BY_KEY_COUNTED),
    (reports.dedup_transactions_by_id, sql.DEDUP_TRANSACTIONS_BY_ID),
    (reports.quarantine_split, sql.QUARANTINE_TRANSACTIONS),
    (reports.store_daily_sales, sql.STORE_DAILY_SALES),
    (reports.category_revenue_share, sql.CATEGORY_REVENUE_SHARE),
    (reports.revenue_float_arithmetic, sql.REVENUE_FLOAT_ARITHMETIC),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, scale, query, expected):
    folder = os.path.join(data_dir, scale)
    assert_matches(query(spark, folder), folder, expected)
