"""What each price report returns, stated as DuckDB SQL."""

from __future__ import annotations

from tillflow.plans.reports_sql import CLEAN_TRANSACTIONS

SALES_AGAINST_PRICE_IN_FORCE = f"""
WITH s AS (SELECT * FROM ({CLEAN_TRANSACTIONS})),
d AS (SELECT product_id, transaction_date AS day, quantile_disc(price, 0.5) AS price
      FROM s WHERE price > 0 AND product_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, lead(day) OVER w AS next_day,
             (SELECT MIN(f.day) FROM d f WHERE f.product_id = d.product_id AND f.day <= d.day AND NOT EXISTS (
                SELECT 1 FROM d x WHERE x.product_id = d.product_id AND x.day BETWEEN f.day AND d.day
                                    AND x.price <> d.price)) AS since
      FROM d WINDOW w AS (PARTITION BY product_id ORDER BY day))
SELECT s.*, r.price AS price_in_force, r.since AS in_force_since, s.price - r.price AS price_change
FROM s LEFT JOIN r ON r.product_id = s.product_id AND r.day < s.transaction_date
                  AND (r.next_day IS NULL OR r.next_day >= s.transaction_date)
"""


def price_change_points_sql(sales: str) -> str:
    """Lasting price shifts in ``sales``, by comparing every earlier price with every later one."""
    return f"""
WITH p AS (SELECT * FROM ({sales}) WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND price > 0),
k AS (SELECT d.product_id, d.day, SUM(CAST(sign(b.price - a.price) AS BIGINT)) AS shift
      FROM (SELECT DISTINCT product_id, transaction_date AS day FROM p) d
      JOIN p a ON a.product_id = d.product_id AND a.transaction_date < d.day
      JOIN p b ON b.product_id = d.product_id AND b.transaction_date >= d.day GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY abs(shift) DESC, day) AS rank,
             (SELECT COUNT(*) FROM p WHERE p.product_id = k.product_id) AS n FROM k)
SELECT t.product_id, t.day AS change_day,
       quantile_disc(p.price, 0.5) FILTER (p.transaction_date < t.day) AS price_before,
       quantile_disc(p.price, 0.5) FILTER (p.transaction_date >= t.day) AS price_after
FROM t JOIN p ON p.product_id = t.product_id
WHERE rank = 1 AND 10 * shift * shift > 9 * (n * n * n + n * n) GROUP BY 1, 2
"""
