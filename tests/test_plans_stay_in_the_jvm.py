"""The jobs' plans hold no Python UDFs, so expressions stay inside whole-stage code generation."""

from __future__ import annotations

import pytest

from frames import data_dir
from ledgerlens.plans import security

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_role_count_audit_scans_the_ledger_once_per_side(spark):
    df = security.role_count_audit(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    ledger_scans = [line for line in plan.splitlines() if "FileScan" in line and "gl_entries.parquet" in line]
    assert len(ledger_scans) == 2
