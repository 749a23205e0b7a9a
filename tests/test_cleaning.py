"""Cleaned records and layers that change their format together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitflow.operators.cleaning import clean_records
from admitflow.plans import layers
from admitflow.presets import BRONZE_TABLE, GOLD_TABLE
from admitflow.sources import tables
from tests.compare import assert_same


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_clean_silver_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(layers.clean_silver_job(spark, data), data, layers.CLEANED_SILVER_SQL)


def test_cleaning_again_changes_nothing(spark, odd_dir):
    text = ["nombre", *layers.CATEGORIES]
    once, aside, _ = clean_records(layers.applicants(spark, odd_dir), text, layers.CATEGORIES, ("dni", "nota_acceso"))
    twice, none, repeats = clean_records(once, text, layers.CATEGORIES, ("dni", "nota_acceso"))
    assert rows(twice) == rows(once) and repeats == 0 and none.isEmpty()
    assert aside.filter("dni IS NOT NULL AND nota_acceso IS NOT NULL").isEmpty() and not aside.isEmpty()


def test_spelling_votes(spark):
    """Made-up spellings with decomposed accents, odd spaces and ties."""
    names = ["Murcia", "MURCIA ", "murcia", "Cádiz", "Cádiz", " CADIZ", "jaén", "Jaen", " \xa0", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, town string")
    clean, aside, _ = clean_records(df, ["town"], {"town": ("Murcia",)}, ("id",))
    found = [r.town for r in clean.orderBy("id").collect()]
    assert found == ["Murcia"] * 3 + ["Cádiz"] * 3 + ["Jaen"] * 2 + [None] * 2 and aside.isEmpty()


def test_a_failed_format_change_leaves_all_old_tables(spark, tmp_path, monkeypatch):
    location = str(tmp_path)
    old = {BRONZE_TABLE: spark.range(5), GOLD_TABLE: spark.range(7).select(F.lit("").alias("x"))}
    for table, df in old.items():
        tables.save_layer(spark, df, table, location)
    paths = {t: tables.layer_path(spark, t, location) for t in old}
    with monkeypatch.context() as patch:
        real = tables._content
        patch.setattr(tables, "_content", lambda df: (0, 0) if "x" in df.columns and "orc" in df.inputFiles()[0] else real(df))
        with pytest.raises(ValueError, match="not the same"):
            tables.change_layer_format(spark, list(old), location, "orc")
    assert {t: tables.layer_path(spark, t, location) for t in old} == paths
    tables.change_layer_format(spark, list(old), location, "orc")
    for table, df in old.items():
        assert tables.layer_path(spark, table, location).endswith("orc")
        assert rows(tables.scan_layer(spark, table, location)) == rows(df) == rows(spark.table(table))


def test_a_format_change_reads_old_rows_only_to_write_them(spark, tmp_path, monkeypatch):
    location, real, summed = str(tmp_path), tables._content, []
    # Repeated rows, nulls and a table without rows.
    kept = {BRONZE_TABLE: spark.createDataFrame([(1, ""), (1, ""), (None, None)], "id int, x string"), GOLD_TABLE: spark.range(0)}
    for table, df in kept.items():
        tables.save_layer(spark, df, table, location)
    monkeypatch.setattr(tables, "_content", lambda df: summed.extend(df.inputFiles()) or real(df))
    tables.change_layer_format(spark, list(kept), location, "orc")
    assert summed and all(path.endswith(".orc") for path in summed)
    for table, df in kept.items():
        assert rows(tables.scan_layer(spark, table, location)) == rows(df)


def test_a_value_lost_in_the_new_format_is_noticed(spark, tmp_path):
    """Text files keep no null apart from an empty line."""
    location = str(tmp_path)
    tables.save_layer(spark, spark.createDataFrame([("a",), (None,)], "value string"), BRONZE_TABLE, location)
    with pytest.raises(ValueError, match="not the same"):
        tables.change_layer_format(spark, [BRONZE_TABLE], location, "text")
    assert tables.layer_path(spark, BRONZE_TABLE, location).endswith("parquet")
