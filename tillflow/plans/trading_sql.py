"""What each trading report returns, stated as DuckDB SQL."""

from __future__ import annotations

from tillflow.plans.reports_sql import CLEAN_PRODUCTS, CLEAN_STORES, CLEAN_TRANSACTIONS, ENRICHED_SALES, SALES_WITH_PRODUCTS
from tillflow.plans.reports_sql import _decimal_expr

WEEKLY_CATEGORY_TREND = f"""
WITH w AS (
  SELECT category, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
         SUM(quantity) AS q, SUM(quantity * price) AS r
  FROM ({SALES_WITH_PRODUCTS}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT w.category, CAST(isoyear(w.week_start) AS INTEGER) AS iso_year,
       CAST(week(w.week_start) AS INTEGER) AS iso_week, w.week_start,
       CAST(w.q AS DOUBLE) AS total_quantity, CAST(w.r AS DOUBLE) AS total_revenue,
       CAST(w.q - p.q AS DOUBLE) AS quantity_change, CAST(w.r - p.r AS DOUBLE) AS revenue_change
FROM w LEFT JOIN w p ON p.category IS NOT DISTINCT FROM w.category AND p.week_start + 7 = w.week_start
"""

TOP_PRODUCTS_BY_STORE = f"""
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, category,
       CAST(q AS DOUBLE) AS total_quantity, CAST(r AS DOUBLE) AS total_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY r DESC, product_id) AS rank
      FROM (SELECT store_id, product_id, product_name, category, SUM(quantity) AS q, SUM(quantity * price) AS r
            FROM ({SALES_WITH_PRODUCTS}) GROUP BY 1, 2, 3, 4) WHERE r IS NOT NULL)
WHERE rank <= 10
"""

STORE_PRICE_OUTLIERS = f"""
WITH s AS (SELECT * FROM ({CLEAN_TRANSACTIONS}) WHERE product_id IS NOT NULL AND price IS NOT NULL),
t AS (SELECT product_id, quantile_disc(price, 0.5) AS typical_price FROM s WHERE price > 0 GROUP BY 1)
SELECT s.*, typical_price, CAST(price AS DOUBLE) / CAST(typical_price AS DOUBLE) AS price_ratio
FROM s JOIN t USING (product_id) WHERE price >= 5 * typical_price OR 5 * price <= typical_price
"""

SILENT_STORE_DAYS = f"""
WITH d AS (
  SELECT DISTINCT store_id, store_name, transaction_date AS day
  FROM ({CLEAN_TRANSACTIONS}) JOIN ({CLEAN_STORES}) USING (store_id) WHERE transaction_date IS NOT NULL),
quiet AS (
  SELECT s.store_id, s.store_name, CAST(g.day AS DATE) AS day
  FROM (SELECT store_id, store_name, MIN(day) AS opened FROM d GROUP BY 1, 2) s,
       (SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS day FROM d) g
  WHERE g.day > s.opened AND NOT EXISTS (SELECT 1 FROM d WHERE d.store_id = s.store_id AND d.day = g.day)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run FROM quiet)
SELECT store_id, store_name, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days,
       MAX(day) = (SELECT MAX(day) FROM d) AS ongoing
FROM runs GROUP BY store_id, store_name, run
"""

_SIX = "transaction_id, store_id, product_id, quantity, transaction_date, price"

SALES_RECONCILIATION = f"""
WITH lines AS (
  SELECT CASE WHEN copy > 1 THEN 'repeat'
              WHEN product_id IS NULL OR product_id NOT IN
                (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
              WHEN store_id IS NULL OR store_id NOT IN
                (SELECT store_id FROM stores WHERE store_id IS NOT NULL) THEN 'unknown_store'
              ELSE 'enriched' END AS outcome,
         {_decimal_expr('quantity', 12, 3)} AS q, {_decimal_expr('price', 14, 4)} AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY {_SIX}) AS copy FROM pos_transactions))
SELECT o.outcome, COUNT(l.outcome) AS lines,
       COUNT(l.outcome) FILTER (WHERE q IS NULL OR p IS NULL) AS lines_without_amount,
       CAST(SUM(q) AS DOUBLE) AS total_quantity, CAST(SUM(q * p) AS DOUBLE) AS total_revenue
FROM (VALUES ('repeat'), ('unknown_product'), ('unknown_store'), ('enriched')) o(outcome)
LEFT JOIN lines l ON l.outcome = o.outcome GROUP BY 1
"""


def _repaired(key: str, dimension: str) -> str:
    plain = "translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"""SELECT i.id, CASE WHEN i.id IN (SELECT {key} FROM ({dimension}) WHERE {key} IS NOT NULL) THEN i.id
                 WHEN COUNT(d.{key}) = 1 THEN MIN(d.{key}) END AS proper
      FROM (SELECT DISTINCT {key} AS id FROM pos_transactions WHERE {key} IS NOT NULL) i
      LEFT JOIN ({dimension}) d ON {plain.format('d.' + key)} = {plain.format('i.id')} GROUP BY 1"""


RECOVERED_SALES = f"""
SELECT s.transaction_id, st.store_id, p.product_id, st.store_name, st.location, p.product_name, p.category,
       s.quantity, s.transaction_date, s.price
FROM ({CLEAN_TRANSACTIONS}) s
JOIN ({_repaired('product_id', CLEAN_PRODUCTS)}) ip ON ip.id = s.product_id
JOIN ({_repaired('store_id', CLEAN_STORES)}) ist ON ist.id = s.store_id
JOIN ({CLEAN_PRODUCTS}) p ON p.product_id = ip.proper
JOIN ({CLEAN_STORES}) st ON st.store_id = ist.proper
WHERE ip.proper <> s.product_id OR ist.proper <> s.store_id
"""

REVENUE_CUBE = f"""
WITH e AS (SELECT *, CAST(year(transaction_date) AS INTEGER) AS year,
                  CAST(month(transaction_date) AS INTEGER) AS month FROM ({ENRICHED_SALES}))
SELECT location, category, year, month, GROUPING(location) = 1, GROUPING(category) = 1, GROUPING(year) = 1,
       COUNT(*), CAST(SUM(quantity) AS DOUBLE), CAST(SUM(quantity * price) AS DOUBLE)
FROM e GROUP BY GROUPING SETS ((location, category, year, month), (location, category), (location, year, month),
                               (category, year, month), (location), (category), (year, month), ())
"""

ROLLING_REVENUE_28_DAYS = f"""
WITH d AS (SELECT store_id, transaction_date, SUM(quantity * price) AS r
           FROM ({SALES_WITH_PRODUCTS}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT d.store_id, d.transaction_date, CAST(SUM(p.r) AS DOUBLE) AS revenue_28_days
FROM d JOIN d p ON p.store_id IS NOT DISTINCT FROM d.store_id
               AND p.transaction_date BETWEEN d.transaction_date - 27 AND d.transaction_date
GROUP BY 1, 2
"""

PRODUCT_ABC_CLASSES = f"""
WITH p AS (SELECT product_id, product_name, category, SUM(quantity * price) AS r
           FROM ({SALES_WITH_PRODUCTS}) GROUP BY 1, 2, 3),
c AS (SELECT *, row_number() OVER (ORDER BY r DESC, product_id) AS rank, SUM(r) OVER () AS total,
             SUM(r) OVER (ORDER BY r DESC, product_id ROWS UNBOUNDED PRECEDING) AS reached
      FROM p WHERE r > 0)
SELECT rank, product_id, product_name, category, CAST(r AS DOUBLE) AS total_revenue,
       CAST(reached AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (reached - r) * 100 < total * 80 THEN 'A' WHEN (reached - r) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM c
"""


def mistyped_ids_sql(sales: str) -> str:
    """Ids in ``sales`` one edit away from exactly one catalogue id, by comparing all pairs."""
    kinds = [f"""
SELECT '{kind}' AS id_kind, w.id AS written_id, MIN(c.id) AS catalogue_id, ANY_VALUE(w.n) AS sale_rows
FROM (SELECT {kind}_id AS id, COUNT(*) AS n FROM ({sales}) GROUP BY 1) w
JOIN (SELECT {kind}_id AS id FROM ({known})) c ON levenshtein(w.id, c.id) = 1
WHERE w.id NOT IN (SELECT {kind}_id FROM ({known}) WHERE {kind}_id IS NOT NULL)
GROUP BY w.id HAVING COUNT(*) = 1""" for kind, known in (("product", CLEAN_PRODUCTS), ("store", CLEAN_STORES))]
    return " UNION ALL ".join(kinds)
