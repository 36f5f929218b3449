"""Row-level security jobs: what each role and user sees, and audits of both sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fiscal_year
from ledgerlens.operators import security as S
from ledgerlens.operators.datasets import finance_base, ledger_star_from, operations_base, risk_base
from ledgerlens.operators.ledger import posted_entries
from ledgerlens.operators.windows import CURRENT, UNBOUNDED
from ledgerlens.plans.sql_parts import (
    FINANCE_CTE,
    OPERATIONS_CTE,
    POSTED_STAR_CTE,
    RISK_CTE,
    fiscal_year_sql,
)
from ledgerlens.sources.warehouse import Warehouse

_ACTIVE_GROUPS_SQL = "SELECT DISTINCT username, group_name FROM user_grants WHERE is_active = 1"
_PLANT_PAIRS_SQL = f"""plant_pairs AS (
  SELECT DISTINCT g.username, f.facility_name, f.facility_id
  FROM ({_ACTIVE_GROUPS_SQL}) g JOIN facilities f ON f.facility_email = g.username
  WHERE g.group_name = 'Operations_Plant'
)"""

USER_VISIBLE_ROWS_SQL = f"""WITH {FINANCE_CTE}, {RISK_CTE}, {OPERATIONS_CTE}, {_PLANT_PAIRS_SQL},
g AS ({_ACTIVE_GROUPS_SQL}),
users AS (SELECT DISTINCT username FROM user_grants WHERE is_active = 1),
fr AS (SELECT ROW_NUMBER() OVER () AS rid, region FROM finance),
fin AS (
  SELECT g.username, COUNT(DISTINCT fr.rid) AS n FROM g JOIN fr
    ON g.group_name = 'Finance_Global'
    OR (g.group_name = 'Finance_NA' AND fr.region = 'North America')
    OR (g.group_name = 'Finance_EMEA' AND fr.region = 'EMEA')
    OR (g.group_name = 'Finance_APAC' AND fr.region = 'APAC')
  GROUP BY 1
),
rk AS (
  SELECT u.username, COUNT(*) AS n
  FROM (SELECT DISTINCT username FROM g WHERE group_name = 'Risk_ReadOnly') u
  JOIN risk r ON r.severity IN ('High', 'Critical') GROUP BY 1
),
op AS (
  SELECT p.username, COUNT(*) AS n
  FROM (SELECT DISTINCT username, facility_name FROM plant_pairs) p
  JOIN operations o ON o.facility_name = p.facility_name GROUP BY 1
)
SELECT u.username, d.dataset,
       CAST(COALESCE(CASE d.dataset WHEN 'Finance' THEN fin.n WHEN 'Risk' THEN rk.n ELSE op.n END, 0)
            AS BIGINT) AS visible_rows
FROM users u CROSS JOIN (VALUES ('Finance'), ('Risk'), ('Operations')) d(dataset)
LEFT JOIN fin ON fin.username = u.username
LEFT JOIN rk ON rk.username = u.username
LEFT JOIN op ON op.username = u.username"""

REGIONAL_ROLE_ROWS_SQL = f"""WITH {FINANCE_CTE}
SELECT 'Finance_Global' AS role, journal_id, region, net_amount FROM finance
UNION ALL SELECT 'Finance_NA', journal_id, region, net_amount FROM finance WHERE region = 'North America'
UNION ALL SELECT 'Finance_EMEA', journal_id, region, net_amount FROM finance WHERE region = 'EMEA'
UNION ALL SELECT 'Finance_APAC', journal_id, region, net_amount FROM finance WHERE region = 'APAC'"""

RISK_READONLY_ROWS_SQL = f"""WITH {RISK_CTE}
SELECT risk_event_id, event_date, severity, impact_amount, division
FROM risk WHERE severity IN ('High', 'Critical')"""

SECURED_RISK_MONTHLY_SQL = f"""WITH {RISK_CTE}
SELECT event_month, COUNT(*) AS events, SUM(impact_amount) AS impact_total
FROM risk WHERE severity IN ('High', 'Critical') GROUP BY 1"""

EMEA_LEDGER_LINES_SQL = """SELECT journal_id, posting_date, account_code, division_id, net_amount FROM gl_entries
WHERE is_reversed = false AND is_template = false
  AND division_id IN (SELECT division_id FROM divisions WHERE region = 'EMEA')"""

PLANT_USER_OPERATIONS_SQL = f"""WITH {OPERATIONS_CTE}, {_PLANT_PAIRS_SQL}
SELECT p.username, o.operation_id, o.facility_name, o.operation_date, o.total_cost
FROM (SELECT DISTINCT username, facility_name FROM plant_pairs) p
JOIN operations o ON o.facility_name = p.facility_name"""

REGION_ENTITLED_FINANCE_SQL = f"""WITH {FINANCE_CTE},
ent AS (SELECT DISTINCT username, region FROM user_grants WHERE is_active = 1 AND region IS NOT NULL)
SELECT e.username, COUNT(f.region) AS visible_rows, SUM(f.net_amount) AS visible_net
FROM ent e LEFT JOIN finance f ON f.region = e.region GROUP BY 1"""

EFFECTIVE_USER_ROLES_SQL = """SELECT DISTINCT username, group_name AS role,
       CASE WHEN group_name LIKE 'Finance%' THEN 'Finance' WHEN group_name = 'Risk_ReadOnly' THEN 'Risk'
            ELSE 'Operations' END AS dataset
FROM user_grants
WHERE is_active = 1 AND group_name IN ('Finance_NA', 'Finance_EMEA', 'Finance_APAC', 'Finance_Global',
                                       'Risk_ReadOnly', 'Operations_Plant')"""

ACTIVE_GROUP_MEMBERSHIPS_SQL = """SELECT user_id, username, display_name, group_name, assigned_date
FROM user_grants WHERE is_active = 1 AND group_name IS NOT NULL"""

SECURED_FINANCE_MEASURES_SQL = f"""WITH {POSTED_STAR_CTE},
m AS (
  SELECT CASE region WHEN 'North America' THEN 'Finance_NA' WHEN 'EMEA' THEN 'Finance_EMEA'
                     WHEN 'APAC' THEN 'Finance_APAC' END AS role,
         period_month, {fiscal_year_sql('period_month')} AS fiscal_year, SUM(net_amount) AS month_net
  FROM posted_star WHERE region IN ('North America', 'EMEA', 'APAC') GROUP BY 1, 2, 3
)
SELECT role, period_month, fiscal_year, month_net,
       SUM(month_net) OVER (PARTITION BY role, fiscal_year ORDER BY period_month) AS ytd_net
FROM m"""

_AUDIT_SIDES_SQL = f"""{FINANCE_CTE}, {RISK_CTE}, {OPERATIONS_CTE}, {_PLANT_PAIRS_SQL},
roles(role) AS (VALUES ('Finance_NA'), ('Finance_EMEA'), ('Finance_APAC'), ('Finance_Global'),
                       ('Risk_ReadOnly'), ('Operations_Plant')),
src_fin AS (
  SELECT g.journal_id, g.posting_date, g.account_code, g.net_amount, d.region
  FROM gl_entries g LEFT JOIN divisions d ON d.division_id = g.division_id
  WHERE g.is_reversed = false AND g.is_template = false
),
src AS (
  SELECT 'Finance_Global' AS role, journal_id AS k1, CAST(posting_date AS VARCHAR) AS k2,
         account_code AS k3, CAST(net_amount AS VARCHAR) AS k4, region AS k5 FROM src_fin
  UNION ALL SELECT CASE region WHEN 'North America' THEN 'Finance_NA' WHEN 'EMEA' THEN 'Finance_EMEA'
                                WHEN 'APAC' THEN 'Finance_APAC' END,
         journal_id, CAST(posting_date AS VARCHAR), account_code, CAST(net_amount AS VARCHAR), region
  FROM src_fin WHERE region IN ('North America', 'EMEA', 'APAC')
  UNION ALL SELECT 'Risk_ReadOnly', risk_event_id, CAST(event_date AS VARCHAR), severity,
         CAST(impact_amount AS VARCHAR), NULL FROM risk_events WHERE severity IN ('High', 'Critical')
  UNION ALL SELECT 'Operations_Plant', o.operation_id, CAST(o.operation_date AS VARCHAR), f.facility_name,
         CAST(o.total_cost AS VARCHAR), NULL
  FROM operations_log o LEFT JOIN facilities f ON f.facility_id = o.facility_id
  WHERE o.facility_id IN (SELECT facility_id FROM plant_pairs)
),
tgt AS (
  SELECT 'Finance_Global' AS role, journal_id AS k1, CAST(posting_date AS VARCHAR) AS k2,
         account_code AS k3, CAST(net_amount AS VARCHAR) AS k4, region AS k5 FROM finance
  UNION ALL SELECT CASE region WHEN 'North America' THEN 'Finance_NA' WHEN 'EMEA' THEN 'Finance_EMEA'
                                WHEN 'APAC' THEN 'Finance_APAC' END,
         journal_id, CAST(posting_date AS VARCHAR), account_code, CAST(net_amount AS VARCHAR), region
  FROM finance WHERE region IN ('North America', 'EMEA', 'APAC')
  UNION ALL SELECT 'Risk_ReadOnly', risk_event_id, CAST(event_date AS VARCHAR), severity,
         CAST(impact_amount AS VARCHAR), NULL FROM risk WHERE severity IN ('High', 'Critical')
  UNION ALL SELECT 'Operations_Plant', operation_id, CAST(operation_date AS VARCHAR), facility_name,
         CAST(total_cost AS VARCHAR), NULL
  FROM operations WHERE facility_name IN (SELECT facility_name FROM plant_pairs)
)"""

ROLE_COUNT_AUDIT_SQL = f"""WITH {_AUDIT_SIDES_SQL},
s AS (SELECT role, COUNT(*) AS n FROM src GROUP BY 1),
t AS (SELECT role, COUNT(*) AS n FROM tgt GROUP BY 1)
SELECT r.role, COALESCE(s.n, 0) AS source_rows, COALESCE(t.n, 0) AS target_rows,
       CASE WHEN COALESCE(s.n, 0) = COALESCE(t.n, 0) THEN 'PASS' ELSE 'FAIL' END AS status
FROM roles r LEFT JOIN s ON s.role = r.role LEFT JOIN t ON t.role = r.role"""

ROLE_ROW_PARITY_SQL = f"""WITH {_AUDIT_SIDES_SQL},
so AS (SELECT role, COUNT(*) AS n FROM (SELECT * FROM src EXCEPT ALL SELECT * FROM tgt) GROUP BY 1),
tgo AS (SELECT role, COUNT(*) AS n FROM (SELECT * FROM tgt EXCEPT ALL SELECT * FROM src) GROUP BY 1)
SELECT r.role, COALESCE(so.n, 0) AS source_only_rows, COALESCE(tgo.n, 0) AS target_only_rows,
       CASE WHEN COALESCE(so.n, 0) = 0 AND COALESCE(tgo.n, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM roles r LEFT JOIN so ON so.role = r.role LEFT JOIN tgo ON tgo.role = r.role"""


def _finance_rows(wh: Warehouse) -> DataFrame:
    """Rows of the finance dataset without its windows (the windows never change row sets)."""
    return finance_base(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions, wh.budget_lines)


def _risk_rows(wh: Warehouse) -> DataFrame:
    return risk_base(wh.risk_events, wh.divisions)


def _ops_rows(wh: Warehouse) -> DataFrame:
    return operations_base(wh.operations_log, wh.products, wh.facilities, wh.divisions)


def user_visible_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each governed dataset every active user may see through their roles.

    Each dataset is aggregated once (finance by region, risk to the visible
    count, operations by facility contact email) and users are matched to
    those small aggregates, never to individual rows.
    """
    wh = Warehouse(spark, base_dir)
    finance_counts = _finance_rows(wh).groupBy("region").agg(F.count(F.lit(1)).alias("rows"))
    risk_visible = S.severity_role(_risk_rows(wh)).agg(F.count(F.lit(1)).alias("rows"))
    emails = wh.facilities.where(F.col("facility_email").isNotNull()).select(
        "facility_name", "facility_email"
    ).distinct()
    plant_counts = (
        _ops_rows(wh).groupBy("facility_name").agg(F.count(F.lit(1)).alias("rows"))
        .join(emails, "facility_name", "inner")
        .groupBy("facility_email").agg(F.sum("rows").alias("rows"))
    )
    return S.visible_row_counts(finance_counts, risk_visible, plant_counts, wh.user_grants)


def regional_role_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finance rows per finance role that sees them: its region's role and the global role."""
    rows = _finance_rows(Warehouse(spark, base_dir)).select("journal_id", "region", "net_amount")
    return S.role_rows(rows, S.finance_role_tags()).select("role", "journal_id", "region", "net_amount")


def risk_readonly_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk events the read-only risk role sees: severity exactly High or Critical."""
    return S.severity_role(_risk_rows(Warehouse(spark, base_dir))).select(
        "risk_event_id", "event_date", "severity", "impact_amount", "division"
    )


def secured_risk_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk events and their impact per month, from only the rows that the read-only risk role sees."""
    return S.severity_role(_risk_rows(Warehouse(spark, base_dir))).groupBy("event_month").agg(
        F.count(F.lit(1)).alias("events"), F.sum("impact_amount").cast("decimal(25,2)").alias("impact_total")
    )


def emea_ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posted ledger lines of the EMEA finance role, which filters the divisions; the ledger itself has no region."""
    wh = Warehouse(spark, base_dir)
    lines = posted_entries(wh.gl_entries).select("journal_id", "posting_date", "account_code", "division_id", "net_amount")
    return S.secure_fact(lines, wh.divisions, "division_id", S.region_predicate("Finance_EMEA")).select(*lines.columns)


def plant_user_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operations rows each plant user sees: facilities whose contact email is the login."""
    wh = Warehouse(spark, base_dir)
    access = S.plant_facility_access(wh.user_grants, wh.facilities, "facility_name")
    return _ops_rows(wh).join(access, "facility_name", "inner").select(
        "username", "operation_id", "facility_name", "operation_date", "total_cost"
    )


def region_entitled_finance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, finance rows and net allowed by the user's region entitlements."""
    wh = Warehouse(spark, base_dir)
    entitlements = (
        S.active_grants(wh.user_grants).where(F.col("region").isNotNull()).select("username", "region").distinct()
    )
    per_region = _finance_rows(wh).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("net_amount").alias("net")
    )
    return entitlements.join(per_region, "region", "left").groupBy("username").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("visible_rows"),
        F.sum("net").cast("decimal(25,2)").alias("visible_net"),
    )


def effective_user_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct security roles held by each active user, with the dataset each role applies to."""
    return S.user_roles(Warehouse(spark, base_dir).user_grants)


def active_group_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group memberships of active users with assignment dates."""
    grants = S.active_grants(Warehouse(spark, base_dir).user_grants)
    return grants.where(F.col("group_name").isNotNull()).select(
        "user_id", "username", "display_name", "group_name", "assigned_date"
    )


def secured_finance_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and fiscal year-to-date net per regional role, from the rows each role sees.

    Rows are filtered by role before aggregating, so no figure includes rows
    hidden from the role.
    """
    star = ledger_star_from(Warehouse(spark, base_dir))
    role = None
    for name, region in S.REGION_ROLES.items():
        cond = F.col("region") == F.lit(region)
        role = F.when(cond, name) if role is None else role.when(cond, name)
    monthly = (
        star.select(role.alias("role"), "period_month", "net_amount")
        .where(F.col("role").isNotNull())
        .groupBy("role", "period_month")
        .agg(F.sum("net_amount").alias("month_net"))
        .withColumn("fiscal_year", fiscal_year("period_month"))
    )
    running = Window.partitionBy("role", "fiscal_year").orderBy("period_month").rowsBetween(UNBOUNDED, CURRENT)
    return monthly.select(
        "role", "period_month", "fiscal_year", "month_net", F.sum("month_net").over(running).alias("ytd_net")
    )


_FINANCE_ROWS = "finance rows"


def _roles_of(group: Column, region: Column) -> Column:
    """Roles a tagged row counts for: finance rows their region's role and the global role."""
    return F.when(group == F.lit(_FINANCE_ROWS), S.finance_role_tags(region)).otherwise(F.array(group))


def _audit_sides(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Source and target rows as (role, k1..k5) with the role's compared columns.

    Finance rows are tagged once, as finance rows with their region in k5;
    they are expanded to their regional and global roles only after
    aggregation. Risk rows carry the read-only role, plant rows the plant
    role. Each side is one union of narrow projections.
    """
    plant_ids = S.plant_facilities(wh.user_grants, wh.facilities, "facility_id")
    plant_names = S.plant_facilities(wh.user_grants, wh.facilities, "facility_name")
    div = wh.divisions.select("division_id", "region")

    def finance(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(_FINANCE_ROWS).alias("role"),
            F.col("journal_id").alias("k1"), F.col("posting_date").cast("string").alias("k2"),
            F.col("account_code").alias("k3"), F.col("net_amount").cast("string").alias("k4"),
            F.col("region").alias("k5"),
        )

    def risk(df: DataFrame) -> DataFrame:
        return S.severity_role(df).select(
            F.lit(S.RISK_ROLE).alias("role"), F.col("risk_event_id").alias("k1"),
            F.col("event_date").cast("string").alias("k2"), F.col("severity").alias("k3"),
            F.col("impact_amount").cast("string").alias("k4"), F.lit(None).cast("string").alias("k5"),
        )

    def plant(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(S.PLANT_ROLE).alias("role"), F.col("operation_id").alias("k1"),
            F.col("operation_date").cast("string").alias("k2"), F.col("facility_name").alias("k3"),
            F.col("total_cost").cast("string").alias("k4"), F.lit(None).cast("string").alias("k5"),
        )

    src_fin = posted_entries(wh.gl_entries).join(div, "division_id", "left")
    src_ops = (
        wh.operations_log.join(plant_ids, "facility_id", "left_semi")
        .join(wh.facilities.select("facility_id", "facility_name"), "facility_id", "left")
    )
    source = finance(src_fin).unionByName(risk(wh.risk_events)).unionByName(plant(src_ops))
    tgt_ops = _ops_rows(wh).join(plant_names, "facility_name", "left_semi")
    target = finance(_finance_rows(wh)).unionByName(risk(_risk_rows(wh))).unionByName(plant(tgt_ops))
    return source, target


def _all_roles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(r,) for r in S.ROLES], "role string")


def role_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For all six roles, rows visible on the source side and in the governed dataset.

    PASS only when the counts are equal; a role that sees nothing still gets
    its row.
    """
    wh = Warehouse(spark, base_dir)
    source, target = _audit_sides(wh)

    def per_role(df: DataFrame, name: str) -> DataFrame:
        counted = df.groupBy("role", "k5").agg(F.count(F.lit(1)).alias("__n"))
        expanded = counted.select(F.explode(_roles_of(F.col("role"), F.col("k5"))).alias("role"), "__n")
        return expanded.groupBy("role").agg(F.sum("__n").alias(name))

    s = per_role(source, "source_rows")
    t = per_role(target, "target_rows")
    sr = F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint")
    tr = F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint")
    return _all_roles(spark).join(s, "role", "left").join(t, "role", "left").select(
        "role", sr.alias("source_rows"), tr.alias("target_rows"),
        F.when(sr == tr, "PASS").otherwise("FAIL").alias("status"),
    )


def role_row_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each role must see the same rows on both sides (as bags), not only as many."""
    wh = Warehouse(spark, base_dir)
    source, target = _audit_sides(wh)
    diff = S.bag_difference(
        source, target, ["k1", "k2", "k3", "k4", "k5"], group=F.col("role"),
        expand=_roles_of(F.col("__group"), F.col("k5")),
    )
    so = F.coalesce(F.col("source_only_rows"), F.lit(0)).cast("bigint")
    to = F.coalesce(F.col("target_only_rows"), F.lit(0)).cast("bigint")
    return _all_roles(spark).join(diff.withColumnRenamed("__group", "role"), "role", "left").select(
        "role", so.alias("source_only_rows"), to.alias("target_only_rows"),
        F.when((so == 0) & (to == 0), "PASS").otherwise("FAIL").alias("status"),
    )
