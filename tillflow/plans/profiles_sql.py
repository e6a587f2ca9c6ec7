"""What each exact profile returns, stated as DuckDB SQL."""

from __future__ import annotations

from tillflow.plans.reports_sql import CLEAN_PRODUCTS, CLEAN_STORES, CLEAN_TRANSACTIONS, SALE_DATE
from tillflow.plans.reports_sql import _date_expr
from tillflow.plans.reports_sql import _decimal_expr as _decimal_text

_SIX = "transaction_id, store_id, product_id, quantity, transaction_date, price"

LATE_ARRIVAL_PROFILE = f"""
WITH l AS (
  SELECT {SALE_DATE} AS sale_date, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS recv
  FROM pos_transactions)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE year(recv) * 12 + month(recv) > year(sale_date) * 12 + month(sale_date))
         AS after_month,
       CAST(MAX(recv - sale_date) AS INTEGER) AS max_delay_days,
       AVG(recv - sale_date) AS mean_delay_days
FROM l WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""

_PATTERNS = ["yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy", "dd/MM/yyyy", "yyyyMMdd", "dd MMM yyyy",
             "MMMM dd, yyyy", "yyyy/MM/dd"]


def _single(i: int, t: str = "transaction_date") -> str:
    # The i-th accepted spelling alone, taken from the coalesce of all of them.
    expr = _date_expr(t)
    parts = expr[len("COALESCE("):-1].split(", CASE WHEN ")
    part = parts[i] if i == 0 else "CASE WHEN " + parts[i]
    return part


_WINNER = ("CASE WHEN transaction_date IS NULL THEN 'missing' "
           + " ".join(f"WHEN ({_single(i)}) IS NOT NULL THEN '{p}'" for i, p in enumerate(_PATTERNS))
           + " ELSE 'unparsed' END")

DATE_PATTERN_PROFILE = f"""
SELECT pattern, COUNT(*) AS rows, MIN(d) AS first_date, MAX(d) AS last_date
FROM (SELECT {_WINNER} AS pattern, {SALE_DATE} AS d FROM pos_transactions) GROUP BY pattern
"""

AMBIGUOUS_DATES = f"""
WITH t AS (SELECT transaction_date, COUNT(*) AS rows FROM pos_transactions
           WHERE transaction_date IS NOT NULL GROUP BY 1),
r AS (SELECT transaction_date, rows, {SALE_DATE} AS chosen,
             [{", ".join(_single(i) for i in range(8))}] AS readings FROM t)
SELECT transaction_date AS date_text, chosen AS chosen_date,
       list_sort(list_distinct(list_filter(readings, lambda d: d IS NOT NULL AND d <> chosen))) AS other_dates,
       rows
FROM r WHERE len(list_filter(readings, lambda d: d IS NOT NULL AND d <> chosen)) > 0
"""

CONFLICTING_TRANSACTION_IDS = f"""
WITH v AS (SELECT {_SIX}, COUNT(*) AS n FROM pos_transactions GROUP BY ALL),
typed AS (SELECT DISTINCT * FROM ({CLEAN_TRANSACTIONS}))
SELECT v.transaction_id, COUNT(*) AS versions, SUM(n) AS rows,
       (SELECT COUNT(*) FROM typed WHERE typed.transaction_id = v.transaction_id) AS typed_versions
FROM v GROUP BY v.transaction_id HAVING COUNT(*) >= 2
"""

DIMENSION_KEY_CONFLICTS = """
SELECT 'Products' AS dataset, product_id AS key_value, COUNT(*) AS versions, SUM(n) AS rows
FROM (SELECT product_id, product_name, category, COUNT(*) AS n FROM products GROUP BY ALL)
GROUP BY product_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'Stores', store_id, COUNT(*), SUM(n)
FROM (SELECT store_id, store_name, location, COUNT(*) AS n FROM stores GROUP BY ALL)
GROUP BY store_id HAVING COUNT(*) >= 2
"""

ORPHAN_SALES_REPORT = f"""
WITH s AS ({CLEAN_TRANSACTIONS})
SELECT 'store' AS id_kind, store_id AS missing_id, COUNT(*) AS sale_rows FROM s
WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM ({CLEAN_STORES})) GROUP BY 2
UNION ALL
SELECT 'product', product_id, COUNT(*) FROM s
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM ({CLEAN_PRODUCTS})) GROUP BY 2
"""

LOAD_AUDIT_BY_FILE = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_SIX} ORDER BY received_at, source_file) AS rn
  FROM pos_transactions)
SELECT source_file, COUNT(*) AS lines, COUNT(*) FILTER (WHERE rn > 1) AS repeats,
       COUNT(*) FILTER (WHERE rn = 1) AS loaded,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM ranked GROUP BY source_file
"""

LATE_REVENUE_RESTATEMENT = f"""
WITH f AS (SELECT {_SIX}, MIN(received_at) AS first_received FROM pos_transactions GROUP BY ALL),
t AS (SELECT f.product_id, {_decimal_text("f.quantity", 12, 3)} AS quantity, {SALE_DATE} AS sale_date,
             {_decimal_text("f.price", 14, 4)} AS price, CAST(first_received AT TIME ZONE 'UTC' AS DATE) AS recv
      FROM f),
m AS (SELECT t.* FROM t JOIN ({CLEAN_PRODUCTS}) p ON t.product_id = p.product_id
      WHERE sale_date IS NOT NULL)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(SUM(quantity * price) AS DOUBLE) AS total_revenue,
       CAST(COALESCE(SUM(quantity * price) FILTER (WHERE year(recv) * 12 + month(recv)
            > year(sale_date) * 12 + month(sale_date)), 0) AS DOUBLE) AS late_revenue,
       CASE WHEN SUM(quantity * price) <> 0 THEN
         CAST(COALESCE(SUM(quantity * price) FILTER (WHERE year(recv) * 12 + month(recv)
              > year(sale_date) * 12 + month(sale_date)), 0) AS DOUBLE)
         / CAST(SUM(quantity * price) AS DOUBLE) END AS late_share
FROM m GROUP BY 1, 2
"""
