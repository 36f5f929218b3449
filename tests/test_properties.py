"""Properties the reports must keep on real warehouse data, whatever the values."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import data_dir
from ledgerlens.plans import risk_operations


def test_defect_ytd_ends_at_the_facility_year_total(spark):
    ytd = risk_operations.defects_fiscal_ytd_monthly(spark, data_dir("sf0.01"))
    keys = ["facility_name", "fiscal_year"]
    last = ytd.groupBy(*keys).agg(F.max_by("ytd_defects", "operation_month").alias("last"),
                                  F.sum("month_defects").alias("total"))
    assert last.where(~F.col("last").eqNullSafe(F.col("total"))).count() == 0
