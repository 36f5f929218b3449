"""Role filters, user visibility and the role audits on small made-up grants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from ledgerlens.operators import security as S
from ledgerlens.plans import security as plans
from ledgerlens.plans import user_access
from ledgerlens.sources import schemas


@pytest.fixture()
def grants(spark):
    # Made-up users and group memberships for the test.
    rows = [
        (1, "global@corp.test", "Global", 1, "Finance_Global", None, dt.date(2024, 1, 1)),
        (1, "global@corp.test", "Global", 1, "Finance_NA", "North America", dt.date(2024, 1, 1)),
        (2, "emea@corp.test", "Emea", 1, "Finance_EMEA", "EMEA", dt.date(2024, 1, 1)),
        (2, "emea@corp.test", "Emea", 1, "finance_emea", "EMEA", dt.date(2024, 1, 1)),
        (3, "gone@corp.test", "Gone", 0, "Finance_Global", None, dt.date(2024, 1, 1)),
        (4, "plant@ops.test", "Plant", 1, "Operations_Plant", None, dt.date(2024, 1, 1)),
        (5, "nobody@corp.test", None, 1, None, None, None),
        (6, "risk@corp.test", "Risk", 1, "Risk_ReadOnly", None, dt.date(2024, 1, 1)),
    ]
    return spark.createDataFrame(rows, schemas.USER_GRANTS)


def test_user_roles_are_exact_and_active_only(grants):
    got = {(r["username"], r["role"]) for r in S.user_roles(grants).collect()}
    assert got == {
        ("global@corp.test", "Finance_Global"), ("global@corp.test", "Finance_NA"),
        ("emea@corp.test", "Finance_EMEA"), ("plant@ops.test", "Operations_Plant"),
        ("risk@corp.test", "Risk_ReadOnly"),
    }


def test_visible_counts_combine_roles_by_or(spark, grants):
    finance_counts = spark.createDataFrame(
        [("North America", 5), ("EMEA", 7), ("APAC", 2), (None, 1)], "region string, rows bigint")
    risk_visible = spark.createDataFrame([(4,)], "rows bigint")
    plant_counts = spark.createDataFrame([("plant@ops.test", 9), ("other@ops.test", 3)],
                                         "facility_email string, rows bigint")
    got = {(r["username"], r["dataset"]): r["visible_rows"]
           for r in S.visible_row_counts(finance_counts, risk_visible, plant_counts, grants).collect()}
    assert got[("global@corp.test", "Finance")] == 15  # every row once, not NA twice
    assert got[("emea@corp.test", "Finance")] == 7
    assert got[("plant@ops.test", "Operations")] == 9
    assert got[("risk@corp.test", "Risk")] == 4
    assert got[("nobody@corp.test", "Finance")] == 0
    assert ("gone@corp.test", "Finance") not in got


def test_role_rows_are_subsets_of_the_dataset(spark):
    base = data_dir("sf0.001")
    rows = plans.regional_role_rows(spark, base)
    total = rows.where(F.col("role") == "Finance_Global").count()
    for role, region in S.REGION_ROLES.items():
        part = rows.where(F.col("role") == role)
        assert part.where(F.col("region") != region).count() == 0
        assert part.count() <= total


def test_plant_access_shared_mailbox_and_null_email(spark, grants):
    facilities = spark.createDataFrame(
        [(1, "North Plant", "Plant", "plant@ops.test"), (2, "South Plant", "Plant", "plant@ops.test"),
         (3, "East Plant", "Plant", None), (4, "West Plant", "Plant", "PLANT@ops.test")],
        schemas.FACILITIES,
    )
    got = {tuple(r) for r in S.plant_facility_access(grants, facilities).collect()}
    assert got == {("plant@ops.test", "North Plant"), ("plant@ops.test", "South Plant")}


def test_swapped_regions_pass_counts_but_fail_rows(spark):
    source = spark.createDataFrame([("j1", "EMEA"), ("j2", "APAC"), ("j3", "EMEA")], "journal_id string, region string")
    target = spark.createDataFrame([("j1", "APAC"), ("j2", "EMEA"), ("j3", "EMEA")], "journal_id string, region string")

    def tagged(df):
        return S.role_rows(df, S.finance_role_tags())

    s, t = tagged(source), tagged(target)
    counts_s = {r["role"]: r["count"] for r in s.groupBy("role").count().collect()}
    counts_t = {r["role"]: r["count"] for r in t.groupBy("role").count().collect()}
    assert counts_s == counts_t
    diff = {r["__group"]: (r["source_only_rows"], r["target_only_rows"])
            for r in S.bag_difference(s, t, ["journal_id", "region"], group=F.col("role")).collect()}
    assert diff["Finance_EMEA"] == (1, 1) and diff["Finance_APAC"] == (1, 1)


def test_audits_cover_all_six_roles(spark):
    base = data_dir("sf0.001")
    assert {r["role"] for r in plans.role_count_audit(spark, base).collect()} == set(S.ROLES)
    assert {r["role"] for r in plans.role_row_parity(spark, base).collect()} == set(S.ROLES)


def test_principal_sees_only_rows_of_their_roles(spark, grants):
    finance = spark.createDataFrame(
        [("j1", "EMEA"), ("j2", "APAC"), ("j3", None), ("j4", "North America")], "journal_id string, region string")

    def seen(user):
        rows = S.visible_rows(finance, S.FINANCE, S.principal_roles(grants, user)).collect()
        return sorted(r["journal_id"] for r in rows)

    assert seen("global@corp.test") == ["j1", "j2", "j3", "j4"]
    assert seen("emea@corp.test") == ["j1"]
    assert seen("nobody@corp.test") == []
    assert seen("gone@corp.test") == []
    assert seen("stranger@corp.test") == []


def test_plant_principal_sees_their_facilities(spark, grants):
    ops = spark.createDataFrame([("o1", "North Plant"), ("o2", "East Plant")], "operation_id string, facility_name string")
    facilities = spark.createDataFrame(
        [(1, "North Plant", "Plant", "plant@ops.test"), (2, "East Plant", "Plant", None)], schemas.FACILITIES)
    roles = S.principal_roles(grants, "plant@ops.test")
    got = S.visible_rows(ops, S.OPERATIONS, roles, "plant@ops.test", facilities).collect()
    assert [r["operation_id"] for r in got] == ["o1"]


def test_a_hidden_dimension_row_hides_its_facts(spark):
    lines = spark.createDataFrame([("j1", 1), ("j2", 2), ("j3", None), ("j4", 7), ("j5", 1)], "journal_id string, division_id int")
    divisions = spark.createDataFrame([(1, "EMEA"), (1, "EMEA"), (2, "APAC"), (7, None)], "division_id int, region string")
    seen = S.secure_fact(lines, divisions, "division_id", S.region_predicate("Finance_EMEA"))
    assert sorted(r["journal_id"] for r in seen.collect()) == ["j1", "j5"]


def test_rows_are_compared_as_bags_after_their_checksums(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("k"), F.when(F.col("id") % 3 == 0, "x").alias("v"))
    changed = rows.withColumn("v", F.when(F.col("k") == "42", "y").otherwise(F.col("v")))

    def difference(a, b):
        return [tuple(r) for r in S.bag_difference(a, b, ["k", "v"]).collect()]

    assert difference(rows, rows.repartition(7)) == []
    assert difference(rows, changed) == [("all", 1, 1)]
    assert difference(rows.unionByName(rows.limit(10)), rows) == [("all", 10, 0)]
    swapped = rows.where("k = '3'").select(F.col("v").alias("k"), F.col("k").alias("v"))
    assert difference(rows.where("k = '3'"), swapped) == [("all", 1, 1)]
    nulls = spark.createDataFrame([(None, "a"), ("a", None)], "k string, v string")
    assert difference(nulls.where("k IS NULL"), nulls.where("v IS NULL")) == [("all", 1, 1)]


@pytest.fixture()
def small_warehouse(spark):
    """Made-up grants and ledger lines of three regions, with running totals that would give hidden lines away."""
    def line(i, division, net):
        return (i, dt.date(2024, 1, 1), 20240101, 1, "4000", 1, division, net, Decimal(0), net, "GL", "B", False, False, None, None, "", dt.datetime(2024, 2, 1))

    gl = [line("a", 1, Decimal(1)), line("b", 2, Decimal(10)), line("c", 1, Decimal(100)), line("d", 3, Decimal(1000)), line("e", 4, Decimal(5))]
    divisions = [(1, "North", "EMEA"), (2, "South", "APAC"), (3, "West", "Latin America"), (4, "None", None)]
    users = [
        ("two@corp.test", "Finance_EMEA", "EMEA", 1), ("two@corp.test", None, "APAC", 1), ("two@corp.test", "Finance_EMEA", "EMEA", 1),
        ("one@corp.test", "Finance_APAC", "Latin America", 1), ("all@corp.test", "Finance_Global", None, 1), ("none@corp.test", None, None, 1),
        ("gone@corp.test", "Finance_Global", "EMEA", 0), ("plant@corp.test", "Operations_Plant", None, 1), ("plant@corp.test", "Risk_ReadOnly", None, 1),
    ]
    facilities = [(1, "A", "Plant", "plant@corp.test"), (2, "B", "Plant", "plant@corp.test"), (3, "C", "Plant", None)]
    ops = [(f"o{f}", "quality", dt.date(2024, 1, 1), 20240101, 1, f, 1, 1, None, Decimal(f), "done", None, 0) for f in (1, 2, 3)]
    risks = [(f"r{s}", dt.date(2024, 1, 1), 20240101, 1, "Credit", None, s, None, Decimal(7), "Open", None, dt.datetime(2024, 1, 2)) for s in ("High", "Low", "high")]
    return SimpleNamespace(
        gl_entries=spark.createDataFrame(gl, schemas.GL_ENTRIES),
        accounts=spark.createDataFrame([(1, "4000", "Sales", "Revenue", None)], schemas.ACCOUNTS),
        cost_centers=spark.createDataFrame([(1, "C", None, "F")], schemas.COST_CENTERS),
        divisions=spark.createDataFrame(divisions, schemas.DIVISIONS),
        budget_lines=spark.createDataFrame([], schemas.BUDGET_LINES),
        products=spark.createDataFrame([(1, "Pump", None)], schemas.PRODUCTS),
        facilities=spark.createDataFrame(facilities, schemas.FACILITIES),
        operations_log=spark.createDataFrame(ops, schemas.OPERATIONS_LOG),
        risk_events=spark.createDataFrame(risks, schemas.RISK_EVENTS),
        user_grants=spark.createDataFrame([(1, u, u, a, g, r, None) for u, g, r, a in users], schemas.USER_GRANTS),
    )


def test_totals_of_one_user_hold_no_hidden_line(small_warehouse):
    def seen(user):
        rows = user_access.secured_finance(small_warehouse, user).orderBy("journal_id").collect()
        return [(r["journal_id"], r["net_amount_prior_month"], r["net_amount_ytd"]) for r in rows]

    assert S.with_most(small_warehouse.user_grants, "region") == "two@corp.test"
    assert seen("two@corp.test") == [("a", None, 1), ("b", 1, 11), ("c", 10, 111)]
    assert seen("one@corp.test") == [("d", None, 1000)]
    assert seen("all@corp.test") == seen("gone@corp.test") == seen("stranger@corp.test") == seen(None) == []


def test_permitted_rows_follow_the_roles_of_each_dataset(small_warehouse):
    def seen(user):
        return sorted(r["row_id"] for r in user_access.permitted_rows(small_warehouse, user).collect())

    assert seen("two@corp.test") == ["a", "c"]
    assert seen("all@corp.test") == ["a", "b", "c", "d", "e"]
    assert seen("plant@corp.test") == ["o1", "o2", "rHigh"]  # one mailbox of two plants
    assert seen("none@corp.test") == seen("gone@corp.test") == seen(None) == []
