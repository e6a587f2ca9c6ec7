"""Data-quality reports checked against independent SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches
from tillflow.plans import checks
from tillflow.session import work_folder
from tillflow.plans import checks_sql as sql

CASES = [
    (checks.null_count, sql.NULL_COUNT),
    (checks.format_violation_count, sql.FORMAT_VIOLATION_COUNT),
    (checks.duplicate_row_count, sql.DUPLICATE_ROW_COUNT),
    (checks.duplicate_key_count, sql.DUPLICATE_KEY_COUNT),
    (checks.data_quality_report, sql.DATA_QUALITY_REPORT),
    (checks.id_format_violations, sql.ID_FORMAT_VIOLATIONS),
    (checks.validate_table, sql.VALIDATE_TABLE),
    (checks.declared_schemas_query, sql.DECLARED_SCHEMAS),
    (checks.ingest_datasets, sql.INGEST_DATASETS),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, data_dir, scale, query, expected):
    folder = os.path.join(data_dir, scale)
    assert_matches(query(spark, folder), folder, expected)


def test_ingested_datasets_are_kept_for_later_steps(spark, data_dir):
    folder, target = os.path.join(data_dir, "odd"), work_folder(spark, "ingest-test")
    kept = {r["dataset"]: r["rows_kept"] for r in checks.ingest_datasets(spark, folder, target).collect()}
    for name, spec in checks.specs(spark, folder).items():
        stored = checks.ingested_dataset(spark, target, spec)
        assert stored.columns == spec.column_names and stored.count() == kept[name]
