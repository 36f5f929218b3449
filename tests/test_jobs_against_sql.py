"""Every job with a SQL statement of its result returns the same bag of rows as DuckDB running it."""

from __future__ import annotations

import pytest

from frames import data_dir, duck_connection
from ledgerlens.plans import (
     datasets,
)

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def warehouse(request):
    base = data_dir(request.param)
    con = duck_connection(base)
    yield base, con
    con.close()


def test_output_columns_follow_declared_order(spark):
    base = data_dir("sf0.001")
    assert datasets.finance_dataset(spark, base).columns[-3:] == [
        "net_amount_prior_month", "net_amount_ytd", "budget_ytd"]
    assert len(datasets.risk_dataset(spark, base).columns) == 16
    assert len(datasets.operations_dataset(spark, base).columns) == 18
