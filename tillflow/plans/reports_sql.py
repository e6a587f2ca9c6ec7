"""What each retail report returns, stated as DuckDB SQL.

Each constant states independently, over the raw tables registered as views
under their own names, what one report returns. Tests run it in DuckDB and
compare the result with the Spark job. The cleaning rules are spelt out
again here rather than shared with the Spark code, so that the two can
disagree when one of them is wrong.
"""

from __future__ import annotations

_MONTHS_SHORT = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_MONTHS_LONG = "january|february|march|april|may|june|july|august|september|october|november|december"


def _date_expr(t: str) -> str:
    # Shape guard and strptime format for each accepted spelling, in priority order.
    tries = [
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
        (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"),
        (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"),
        (r"\d{8}", "%Y%m%d"),
        (r"\d{2} (?i:" + _MONTHS_SHORT + r") \d{4}", "%d %b %Y"),
        (r"(?i:" + _MONTHS_LONG + r") \d{2}, \d{4}", "%B %d, %Y"),
        (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
    ]
    parts = [f"CASE WHEN regexp_full_match({t}, '{rx}') THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END"
             for rx, fmt in tries]
    return "COALESCE(" + ", ".join(parts) + ")"


def _decimal_expr(t: str, precision: int, scale: int) -> str:
    rx = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return (f"CASE WHEN regexp_full_match({t}, '{rx}') "
            f"THEN TRY_CAST(trim({t}) AS DECIMAL({precision},{scale})) END")


SALE_DATE = _date_expr("transaction_date")

CLEAN_TRANSACTIONS = f"""
SELECT transaction_id, store_id, product_id,
       {_decimal_expr('quantity', 12, 3)} AS quantity,
       {SALE_DATE} AS transaction_date,
       {_decimal_expr('price', 14, 4)} AS price
FROM (SELECT DISTINCT transaction_id, store_id, product_id, quantity, transaction_date, price
      FROM pos_transactions)
"""

CLEAN_PRODUCTS = """
SELECT product_id, product_name, category FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT product_id, product_name, category FROM products))
WHERE rn = 1
"""

CLEAN_STORES = """
SELECT store_id, store_name, location FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id
                               ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT store_id, store_name, location FROM stores))
WHERE rn = 1
"""

SALES_WITH_PRODUCTS = f"""
SELECT s.transaction_id, s.store_id, s.product_id, s.quantity, s.transaction_date, s.price,
       p.product_name, p.category
FROM ({CLEAN_TRANSACTIONS}) s JOIN ({CLEAN_PRODUCTS}) p ON s.product_id = p.product_id
"""

ENRICHED_SALES = f"""
SELECT sp.transaction_id, st.store_name, st.location, sp.product_name, sp.category,
       sp.quantity, sp.transaction_date, sp.price
FROM ({SALES_WITH_PRODUCTS}) sp JOIN ({CLEAN_STORES}) st ON sp.store_id = st.store_id
"""

_BAND = """CASE WHEN price IS NULL OR price < 0 THEN NULL
                WHEN price < 20 THEN 'Low' WHEN price <= 100 THEN 'Medium' ELSE 'High' END"""

ENRICHED_SALES_PRICED = f"SELECT *, {_BAND} AS price_category FROM ({ENRICHED_SALES})"

PRICE_CATEGORY = f"SELECT *, {_BAND} AS price_category FROM ({CLEAN_TRANSACTIONS})"

CALENDAR_PARTS = f"""
SELECT *, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month
FROM ({CLEAN_TRANSACTIONS})
"""

REVENUE_BY_STORE_CATEGORY = f"""
SELECT store_id, category, CAST(SUM(quantity * price) AS DOUBLE) AS total_revenue
FROM ({SALES_WITH_PRODUCTS}) GROUP BY store_id, category
"""

MONTHLY_QUANTITY_BY_CATEGORY = f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       category, CAST(SUM(quantity) AS DOUBLE) AS total_quantity_sold
FROM ({SALES_WITH_PRODUCTS}) GROUP BY 1, 2, 3
"""

PRICE_BAND_MIX = f"""
SELECT category, price_category, COUNT(*) AS sales,
       CAST(SUM(quantity) AS DOUBLE) AS total_quantity,
       CAST(SUM(quantity * price) AS DOUBLE) AS total_revenue
FROM ({ENRICHED_SALES_PRICED}) GROUP BY 1, 2
"""

STANDARDIZE_DATES = f"SELECT *, {SALE_DATE} AS standardized_date FROM pos_transactions"

ENFORCE_SCHEMA = f"""
SELECT transaction_id, store_id, product_id,
       {_decimal_expr('quantity', 12, 3)} AS quantity,
       {SALE_DATE} AS transaction_date,
       {_decimal_expr('price', 14, 4)} AS price
FROM pos_transactions
"""

DEDUP_ROWS = "SELECT DISTINCT * FROM pos_transactions"

DEDUP_BY_KEY = """
SELECT transaction_id, store_id, product_id, quantity, transaction_date, price, source_file, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
        store_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST,
        transaction_date ASC NULLS LAST, price ASC NULLS LAST, source_file ASC NULLS LAST,
        received_at ASC NULLS LAST) AS rn
      FROM pos_transactions)
WHERE rn = 1
"""

DEDUP_BY_KEY_COUNTED = """
SELECT product_id, product_name, category, n - 1 AS duplicates_removed
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        product_name ASC NULLS LAST, category ASC NULLS LAST) AS rn,
        COUNT(*) OVER (PARTITION BY product_id) AS n
      FROM products)
WHERE rn = 1
"""

DEDUP_TRANSACTIONS_BY_ID = f"""
SELECT transaction_id, store_id, product_id, quantity, transaction_date, price
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
        store_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST,
        transaction_date ASC NULLS LAST, price ASC NULLS LAST) AS rn
      FROM ({CLEAN_TRANSACTIONS}))
WHERE rn = 1
"""

QUARANTINE_TRANSACTIONS = f"""
SELECT s.*, list_sort(list_filter([
         CASE WHEN s.transaction_date IS NULL THEN 'bad_date' END,
         CASE WHEN s.quantity IS NULL THEN 'bad_quantity' END,
         CASE WHEN s.price IS NULL THEN 'bad_price' END,
         CASE WHEN s.price < 0 THEN 'negative_price' END,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product' END,
         CASE WHEN st.store_id IS NULL THEN 'unknown_store' END], lambda x: x IS NOT NULL)) AS reasons,
       (s.transaction_date IS NULL OR s.quantity IS NULL OR s.price IS NULL OR s.price < 0
        OR p.product_id IS NULL OR st.store_id IS NULL) AS quarantined
FROM ({CLEAN_TRANSACTIONS}) s
LEFT JOIN ({CLEAN_PRODUCTS}) p ON s.product_id = p.product_id
LEFT JOIN ({CLEAN_STORES}) st ON s.store_id = st.store_id
"""

STORE_DAILY_SALES = f"""
SELECT store_id, transaction_date, COUNT(*) AS sales, CAST(SUM(quantity) AS DOUBLE) AS total_quantity,
       CAST(SUM(quantity * price) AS DOUBLE) AS total_revenue
FROM ({CLEAN_TRANSACTIONS}) GROUP BY 1, 2
"""

CATEGORY_REVENUE_SHARE = f"""
WITH r AS (SELECT store_id, category, SUM(quantity * price) AS rev FROM ({SALES_WITH_PRODUCTS}) GROUP BY 1, 2)
SELECT store_id, category, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(CASE WHEN SUM(rev) OVER (PARTITION BY store_id) <> 0
                 THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY store_id) AS DOUBLE) END
            AS DOUBLE) AS revenue_share
FROM r
"""

_FLOAT_TEXT = r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|infinity))\s*"


def _float_expr(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{_FLOAT_TEXT}') THEN TRY_CAST(trim({t}) AS FLOAT) END"


REVENUE_FLOAT_ARITHMETIC = f"""
WITH s AS (
  SELECT DISTINCT transaction_id, store_id, product_id, quantity, transaction_date, price FROM pos_transactions),
f AS (SELECT store_id, product_id, {_float_expr('quantity')} AS q, {_float_expr('price')} AS p FROM s)
SELECT f.store_id, c.category, SUM(CAST(CAST(q * p AS FLOAT) AS DOUBLE)) AS total_revenue
FROM f JOIN ({CLEAN_PRODUCTS}) c ON f.product_id = c.product_id
GROUP BY 1, 2
"""
