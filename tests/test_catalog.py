"""Column-map renames, normalised names and subject-area slices on made-up catalog rows."""

from __future__ import annotations

import pytest

from frames import data_dir
from ledgerlens.operators import catalog as C
from ledgerlens.operators import datasets as D
from ledgerlens.plans.risk_operations import subject_area_rows
from ledgerlens.sources import schemas
from ledgerlens.sources.warehouse import Warehouse


@pytest.fixture()
def column_map(spark):
    # Made-up catalog rows for the test.
    rows = [
        ("Finance - AP", "AP Table", "Vendor Amount", "AP_NET", "DECIMAL", "Finance", "net_amount", "migrated"),
        ("Finance - AP", "AP Table", "Posting Date", "AP_DATE", "DATE", "Finance", "posting_date", "migrated"),
        ("Finance - AP", "AP Table", "Vendor Name", "AP_VENDOR", "VARCHAR", "Finance",
         "(joined from vendor dimension)", "pending"),
        ("Finance - GL", "GL Table", "Net", "GL_NET", "DECIMAL", "Finance", "net_amount", "migrated"),
        ("Finance - GL", "GL Table", "Net Amount", "GL_NET2", "DECIMAL", "Finance", "net_amount", "migrated"),
    ]
    return spark.createDataFrame(rows, schemas.COLUMN_MAP)


def test_mapping_skips_placeholders(column_map):
    assert C.column_mapping_for(column_map, "Finance - AP") == {
        "Vendor Amount": "net_amount", "Posting Date": "posting_date"}


def test_mapping_refuses_conflicts(column_map):
    with pytest.raises(ValueError):
        C.column_mapping_for(column_map, "Finance - GL")


def test_apply_mapping_and_normalise(spark):
    df = spark.createDataFrame([(1, 2)], "`Vendor Amount` int, `Impact / Exposure` int")
    renamed = C.apply_column_mapping(df, {"Vendor Amount": "net_amount"})
    assert renamed.columns == ["net_amount", "Impact / Exposure"]
    assert C.normalize_column_names(df).columns == ["vendor_amount", "impact___exposure"]
    with pytest.raises(ValueError):
        C.apply_column_mapping(df, {"Vendor Amount": "x", "Impact / Exposure": "x"})


def test_report_columns_are_renamed_and_technical_ones_dropped(spark):
    # A made-up extract row for the test.
    df = spark.createDataFrame([(1, "a", 7, 8)], "`Net Amount` int, `Region/Area` string, `RPD Alias Key` int, lts_source_id int")
    cleaned = C.clean_report_columns(df)
    assert cleaned.columns == ["net_amount", "region_area"] and cleaned.first() == (1, "a")
    with pytest.raises(ValueError):
        C.clean_report_columns(spark.createDataFrame([(1, 2)], "`Net Amount` int, `net/amount` int"))


def test_subject_area_slices_partition_their_dataset(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    risk, ops = D.risk_from(wh), D.operations_from(wh)
    credit = subject_area_rows(risk, ops, "Risk - Credit")
    assert credit.where("risk_category <> 'Credit'").count() == 0
    assert credit.count() > 0
    with pytest.raises(KeyError):
        subject_area_rows(risk, ops, "Finance - GL")
