"""Catalogue refreshes, and changes between versions, on a few made-up sales."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillflow.operators.changes import row_changes
from tillflow.plans import catalogue, retail
from tillflow.plans.publish import read_enriched
from tillflow.session import work_folder

PRODUCTS = "product_id string, product_name string, category string"
FIRST = [("p1", "tea", "Drinks & more"), ("p2", "jam", None), ("p3", "cola", "Drinks & more"), ("p4", "bread", "Café"),
         ("p5", "roll", "Café"), ("p6", "gone", "Old")]


@pytest.fixture()
def shop(spark):
    rows = [(f"t{day}{p}", "s1", f"p{p}", day) for day in (1, 2) for p in range(1, 7)] + [("t9", "s9", "p1", 3)]
    sales = spark.createDataFrame(rows, "transaction_id string, store_id string, product_id string, day int").select(
        "transaction_id", "store_id", "product_id", F.lit(1).cast("decimal(12,3)").alias("quantity"),
        F.expr("date_add(DATE '2024-02-29', day)").alias("transaction_date"), F.lit(2).cast("decimal(14,4)").alias("price"))
    stores = spark.createDataFrame([("s1", "North", "A")], "store_id string, store_name string, location string")
    return sales, stores


def _files(path: str) -> dict[str, list[str]]:
    found = {}
    for folder, _, names in os.walk(path):
        if data := sorted(n for n in names if n.endswith(".parquet")):
            found[os.path.relpath(folder, path)] = data
    return found


def test_only_partitions_with_sales_of_changed_products_are_written(spark, shop):
    sales, stores = shop
    dataset, state = work_folder(spark, "catalogue"), work_folder(spark, "catalogue-state")
    # p1 is renamed, p5 moves to a new category, and p4's only neighbour leaves it alone; p2 gets an empty category.
    later = [("p1", "green tea", "Drinks & more"), ("p2", "jam", ""), *FIRST[2:4], ("p5", "roll", "Bakery 100%")]

    def refresh(products: list[tuple]) -> int | None:
        products = spark.createDataFrame(products, PRODUCTS)
        run = catalogue.refresh_catalogue(sales, products, stores, dataset, state)
        wanted = retail.enriched_sales(retail.sales_with_products(sales, products), stores).withColumn(
            "category", F.expr("NULLIF(category, '')"))
        stored = read_enriched(spark, dataset)
        assert rows_of(stored) == rows_of(wanted.select(stored.columns))
        return run

    assert refresh(FIRST) == 0
    before = _files(dataset)
    assert refresh([*later, FIRST[5]]) == 1
    after = _files(dataset)
    same = {folder for folder in before if before[folder] == after[folder]}
    assert same == {f for f in before if f.startswith("category=Old")}
    assert refresh(later) == 2  # the category of a product that is gone is left without sales
    assert refresh(later) is None
    assert refresh(FIRST) == 3


def test_a_stopped_refresh_is_done_again(spark, shop, monkeypatch):
    sales, stores = shop
    dataset, state = work_folder(spark, "stopped"), work_folder(spark, "stopped-state")
    first, later = (spark.createDataFrame(p, PRODUCTS) for p in (FIRST, [("p1", "tea", "New"), *FIRST[2:]]))
    catalogue.refresh_catalogue(sales, first, stores, dataset, state)
    write = catalogue.write_table

    def stop_at_dataset(rows, path, *args, **kwargs):
        if path == dataset:
            raise InterruptedError
        write(rows, path, *args, **kwargs)

    monkeypatch.setattr(catalogue, "write_table", stop_at_dataset)
    with pytest.raises(InterruptedError):
        catalogue.refresh_catalogue(sales, later, stores, dataset, state)
    monkeypatch.undo()
    assert catalogue.refresh_catalogue(sales, later, stores, dataset, state) == 1
    found = {tuple(r) for r in read_enriched(spark, dataset).select("product_name", "category").distinct().collect()}
    assert found == {("tea", "New"), *(p[1:] for p in FIRST[2:])}


def test_changed_sales_are_written_once(spark, shop, monkeypatch):
    sales, stores = shop
    dataset, state = work_folder(spark, "once"), work_folder(spark, "once-state")
    first, later = (spark.createDataFrame(p, PRODUCTS) for p in (FIRST, [("p1", "tea", "New"), *FIRST[1:]]))
    catalogue.refresh_catalogue(sales, first, stores, dataset, state)
    write, written = catalogue.write_table, []

    def record(rows, path, *args, **kwargs):
        if "transaction_id" in rows.columns:
            written.append(path)
        write(rows, path, *args, **kwargs)

    monkeypatch.setattr(catalogue, "write_table", record)
    catalogue.refresh_catalogue(sales, later, stores, dataset, state)
    assert written == [dataset]


def test_row_changes_turn_one_version_into_the_other(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2), ("c", 3)], "id string, price int")
    new = spark.createDataFrame([("a", 1), ("b", None), ("d", 3), ("d", 3), ("c", 3)], "id string, price int")
    old, new = (t.select("id", F.col("price").cast("decimal(10,2)")) for t in (old, new))
    change = {(r[0], r[2], r[3]) for r in row_changes(old, new).collect()}
    assert change == {("a", "removed", 1), (None, "removed", 1), ("d", "added", 2)}
    assert {(r[0], r[2], r[3]) for r in row_changes(new, old).collect()} == {
        (i, {"added": "removed", "removed": "added"}[c], n) for i, c, n in change}
