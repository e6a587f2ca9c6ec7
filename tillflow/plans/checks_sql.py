"""What each data-quality report returns, stated as DuckDB SQL.

Each constant states independently what one report returns, over the raw
tables registered as views under their own names.
"""

from __future__ import annotations

# The declared retail columns: dataset, source table, column, declared type, unique key.
DECLARED = [
    ("SalesTransactions", "pos_transactions", "transaction_id", "string", False),
    ("SalesTransactions", "pos_transactions", "store_id", "string", False),
    ("SalesTransactions", "pos_transactions", "product_id", "string", False),
    ("SalesTransactions", "pos_transactions", "quantity", "float", False),
    ("SalesTransactions", "pos_transactions", "transaction_date", "date", False),
    ("SalesTransactions", "pos_transactions", "price", "float", False),
    ("Products", "products", "product_id", "string", True),
    ("Products", "products", "product_name", "string", False),
    ("Products", "products", "category", "string", False),
    ("Stores", "stores", "store_id", "string", True),
    ("Stores", "stores", "store_name", "string", False),
    ("Stores", "stores", "location", "string", False),
]
SALES_RAW_COLUMNS = ["transaction_id", "store_id", "product_id", "quantity", "transaction_date",
                     "price", "source_file", "received_at"]

_FLOAT_RX = r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|infinity))\s*"
_ISO_RX = r"\s*\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)?\s*"
_UUID_RX = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def _valid(c: str, t: str) -> str:
    if t == "string":
        return f"({c} IS NOT NULL)"
    if t == "float":
        return f"COALESCE(regexp_full_match({c}, '{_FLOAT_RX}'), false)"
    y = rf"regexp_extract({c}, '^\s*(\d{{4}})', 1)"
    m = rf"NULLIF(regexp_extract({c}, '^\s*\d{{4}}-(\d{{1,2}})', 1), '')"
    d = rf"NULLIF(regexp_extract({c}, '^\s*\d{{4}}-\d{{1,2}}-(\d{{1,2}})', 1), '')"
    return (f"COALESCE(regexp_full_match({c}, '{_ISO_RX}') AND "
            f"TRY_CAST({y} || '-' || COALESCE({m}, '1') || '-' || COALESCE({d}, '1') AS DATE) IS NOT NULL, false)")


def _sales_declared():
    return [(c, t) for ds, _, c, t, _ in DECLARED if ds == "SalesTransactions"]


NULL_COUNT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM pos_transactions"
    for c in SALES_RAW_COLUMNS)

FORMAT_VIOLATION_COUNT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS expected_type, "
    f"COUNT(*) FILTER (WHERE NOT {_valid(c, t)}) AS violation_count FROM pos_transactions"
    for c, t in _sales_declared())


def _declared_cols(dataset: str) -> str:
    return ", ".join(c for ds, _, c, _, _ in DECLARED if ds == dataset)


def _table(dataset: str) -> str:
    return next(tb for ds, tb, _, _, _ in DECLARED if ds == dataset)


_DATASETS = ["SalesTransactions", "Products", "Stores"]

DUPLICATE_ROW_COUNT = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, (SELECT COUNT(*) FROM {_table(ds)}) AS rows, "
    f"(SELECT COUNT(*) FROM {_table(ds)}) - "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT {_declared_cols(ds)} FROM {_table(ds)})) AS duplicate_rows"
    for ds in _DATASETS)

DUPLICATE_KEY_COUNT = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, '{k}' AS key_column, (SELECT COUNT(*) FROM {tb}) AS rows, "
    f"(SELECT COUNT(*) FROM {tb}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {k} FROM {tb})) AS duplicate_keys"
    for tb, k in (("pos_transactions", "transaction_id"), ("products", "product_id"), ("stores", "store_id")))

DATA_QUALITY_REPORT = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, '{c}' AS column_name, '{t}' AS declared_type, COUNT(*) AS rows, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) FILTER (WHERE NOT {_valid(c, t)}) AS violation_count, "
    f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {c} FROM {tb})) AS duplicate_values FROM {tb}"
    for ds, tb, c, t, _ in DECLARED)

ID_FORMAT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_ids, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{_UUID_RX}')) AS non_canonical "
    f"FROM {tb}"
    for tb, c in (("pos_transactions", "transaction_id"), ("pos_transactions", "store_id"),
                  ("pos_transactions", "product_id"), ("products", "product_id"), ("stores", "store_id")))

_ACTUAL_SALES_TYPES = {"transaction_id": "string", "store_id": "string", "product_id": "string",
                       "quantity": "string", "transaction_date": "string", "price": "string",
                       "source_file": "string", "received_at": "timestamp"}


def _validate_row(c: str) -> str:
    exp = dict(_sales_declared()).get(c)
    act = _ACTUAL_SALES_TYPES.get(c)
    status = "unexpected" if exp is None else "missing" if act is None else (
        "ok" if exp == act else "type_mismatch")
    viol = f"COUNT(*) FILTER (WHERE NOT {_valid(c, exp)})" if exp and act else "CAST(NULL AS BIGINT)"
    nulls = f"COUNT(*) FILTER (WHERE {c} IS NULL)" if act else "CAST(NULL AS BIGINT)"
    exp_sql = f"'{exp}'" if exp else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{c}' AS column_name, {exp_sql} AS expected_type, '{act}' AS actual_type, "
            f"'{status}' AS status, {nulls} AS null_count, {viol} AS violation_count, "
            f"false AS schema_matches FROM pos_transactions")


VALIDATE_TABLE = " UNION ALL ".join(_validate_row(c) for c in SALES_RAW_COLUMNS)

DECLARED_SCHEMAS = """
SELECT dataset, source_table,
       list(column_name ORDER BY position) AS column_names,
       list(column_type ORDER BY position) AS column_types,
       COALESCE(list(column_name ORDER BY position) FILTER (WHERE lower(is_unique) = 'true'), []) AS unique_keys
FROM dataset_columns GROUP BY dataset, source_table
"""


def _ingest_row(ds: str) -> str:
    tb, cols = _table(ds), _declared_cols(ds)
    keys = [c for d, _, c, _, u in DECLARED if d == ds and u]
    kept = f"(SELECT DISTINCT {cols} FROM {tb})"
    for k in keys:
        others = [c for d, _, c, _, _ in DECLARED if d == ds and c != k]
        order = ", ".join(f"{o} ASC NULLS LAST" for o in others)
        kept = (f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY {order}) AS rn "
                f"FROM {kept}) WHERE rn = 1)")
    return (f"SELECT '{ds}' AS dataset, (SELECT COUNT(*) FROM {tb}) AS rows_read, "
            f"(SELECT COUNT(*) FROM {tb}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {tb})) "
            f"AS exact_duplicates_removed, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {tb})) - (SELECT COUNT(*) FROM {kept}) "
            f"AS key_duplicates_removed, (SELECT COUNT(*) FROM {kept}) AS rows_kept")


INGEST_DATASETS = " UNION ALL ".join(_ingest_row(ds) for ds in _DATASETS)
