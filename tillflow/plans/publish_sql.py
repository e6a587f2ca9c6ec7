"""What each published dataset reads back as, stated as DuckDB SQL.

Text written as CSV or as a partition folder name comes back NULL when it
was empty, so these statements turn empty text into NULL where the format
does.
"""

from __future__ import annotations

from tillflow.plans.reports_sql import (
    CLEAN_STORES,
    CLEAN_TRANSACTIONS,
    ENRICHED_SALES,
    ENRICHED_SALES_PRICED,
    MONTHLY_QUANTITY_BY_CATEGORY,
    REVENUE_BY_STORE_CATEGORY,
)

_STORED = ("transaction_id, store_name, location, product_name, quantity, price, "
           "NULLIF(category, '') AS category, transaction_date")

PUBLISH_ENRICHED_PARTITIONED = f"SELECT {_STORED} FROM ({ENRICHED_SALES})"

PUBLISH_MONTHLY_QUANTITY = MONTHLY_QUANTITY_BY_CATEGORY

PUBLISH_REVENUE_CSV = (f"SELECT store_id, category, "
                       f"total_revenue FROM ({REVENUE_BY_STORE_CATEGORY})")

PUBLISH_ENRICHED_PRICED = ENRICHED_SALES_PRICED

PARQUET_SINK = CLEAN_TRANSACTIONS

PARTITIONED_SINK = (f"SELECT NULLIF(category, '') AS category, transaction_date, COUNT(*) AS rows "
                    f"FROM ({ENRICHED_SALES}) GROUP BY 1, 2")

ENRICHED_SLICE_READ = (f"SELECT {_STORED} FROM ({ENRICHED_SALES}) WHERE category = 'Dairy' "
                       f"AND transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'")

_STORES_TEXT = "store_id, store_name, location"

CSV_SINK = (f"SELECT true AS has_header, {_STORES_TEXT} FROM ({CLEAN_STORES}) "
            f"UNION ALL SELECT false, {_STORES_TEXT} FROM ({CLEAN_STORES})")

SINK_SAVE_MODES = f"""
WITH n AS (SELECT COUNT(*) AS n FROM ({CLEAN_STORES}))
SELECT 1 AS step, 'overwrite' AS mode, n AS rows_in_target, false AS failed FROM n
UNION ALL SELECT 2, 'append', 2 * n, false FROM n
UNION ALL SELECT 3, 'ignore', 2 * n, false FROM n
UNION ALL SELECT 4, 'error', 2 * n, true FROM n
"""

RETAIL_BATCH_JOB = f"""
SELECT 'enriched_sales' AS output, COUNT(*) AS rows FROM ({ENRICHED_SALES})
UNION ALL SELECT 'monthly_quantity', COUNT(*) FROM ({MONTHLY_QUANTITY_BY_CATEGORY})
UNION ALL SELECT 'revenue', COUNT(*) FROM ({REVENUE_BY_STORE_CATEGORY})
UNION ALL SELECT 'enriched_sales_priced', COUNT(*) FROM ({ENRICHED_SALES_PRICED})
"""
