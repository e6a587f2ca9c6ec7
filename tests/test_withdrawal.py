"""Upload files taken back out of the published datasets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillflow.plans import publish, reports, retail
from tillflow.plans.withdrawal import lost_lines, withdraw_uploads
from tillflow.session import work_folder


def _partition_files(path: str) -> dict[str, set[str]]:
    return {folder: {n for n in names if n.endswith(".parquet")} for folder, _, names in os.walk(path)}


def test_a_line_that_another_file_holds_is_not_lost(spark):
    columns = "source_file string, transaction_id string, store_id string, product_id string, quantity string, " \
              "transaction_date string, price string"
    kept, gone = ("t1", "s1", None, "1", "2024-01-01", "2"), ("t2", "s1", None, "1", "2024-01-01", "2")
    lines = spark.createDataFrame([("a", *kept), ("b", *kept), ("b", *gone), ("b", *gone), (None, *kept)], columns)
    withdrawn = spark.createDataFrame([("b",), ("b",), ("never received",)], "source_file string")
    assert [tuple(r) for r in lost_lines(lines, withdrawn).collect()] == [gone]


def test_datasets_become_what_they_were_without_the_files(spark, data_dir):
    folder, base = os.path.join(data_dir, "odd"), work_folder(spark, "withdraw-test")
    written = publish.run_retail_job(spark, folder, f"{base}/out", f"{base}/stage")
    stored = {name: rows_of(df) for name, df in written.items()}
    before = _partition_files(f"{base}/out/enriched_sales")
    lines, products, stores = (read(spark, folder) for read in (
        reports.raw_sales, reports.clean_products, reports.clean_stores))
    wanted = F.col("source_file").between("upload/till_20240601", "upload/till_20240603~")
    withdrawn = lines.where(wanted).select("source_file")
    assert not withdrawn.isEmpty()

    matched = retail.sales_with_products(retail.clean_sales(lines.where(~wanted)), products)
    priced = retail.with_price_band(retail.enriched_sales(matched, stores), on_invalid="null")
    for turn in range(2):
        withdraw_uploads(lines, withdrawn, products, stores, f"{base}/out", f"{base}/withdraw-{turn}")
        for name, result in (("enriched_sales_priced", priced),
                             ("monthly_quantity", retail.monthly_quantity_by_category(matched))):
            found = rows_of(spark.read.parquet(f"{base}/out/{name}"))
            assert found == rows_of(result) != stored[name]
        revenue = publish.read_revenue_csv(spark, f"{base}/out/revenue")
        assert rows_of(revenue.fillna("", "category")) == rows_of(
            retail.revenue_by_store_category(matched).fillna("", "category"))
        enriched = publish.read_enriched(spark, f"{base}/out/enriched_sales")
        assert rows_of(enriched) == rows_of(
            priced.withColumn("category", F.expr("NULLIF(category, '')")).select(enriched.columns))
        if turn == 0:
            after = _partition_files(f"{base}/out/enriched_sales")
            changed = sum(after[f] != names for f, names in before.items())
            assert before.keys() == after.keys() and 0 < changed < len(before) / 2
