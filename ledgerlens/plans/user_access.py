"""What single users see: through their regions, through their roles, and whether both agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import datasets as D
from ledgerlens.operators import security as S
from ledgerlens.plans.sql_parts import FINANCE_CTE, OPERATIONS_CTE, RISK_CTE
from ledgerlens.sources.warehouse import Warehouse

_ROLE_LIST_SQL = ", ".join(f"'{role}'" for role in S.ROLES)
_REGION_OF_ROLE_SQL = "CASE group_name " + " ".join(f"WHEN '{r}' THEN '{region}'" for r, region in S.REGION_ROLES.items()) + " END"

USER_SECURED_FINANCE_SQL = f"""WITH one AS (
  SELECT username FROM user_grants WHERE is_active = 1 GROUP BY 1 ORDER BY count(DISTINCT region) DESC, username LIMIT 1),
all_divisions AS (SELECT * FROM divisions),
mine AS (SELECT * FROM all_divisions WHERE region IN (
  SELECT region FROM user_grants JOIN one USING (username) WHERE is_active = 1 AND region IS NOT NULL)),
{FINANCE_CTE.replace("JOIN divisions d", "JOIN mine d")}
SELECT * FROM finance"""

USER_PERMITTED_ROWS_SQL = f"""WITH {FINANCE_CTE}, {RISK_CTE}, {OPERATIONS_CTE},
one AS (
  SELECT username FROM user_grants WHERE is_active = 1
  GROUP BY 1 ORDER BY count(DISTINCT CASE WHEN group_name IN ({_ROLE_LIST_SQL}) THEN group_name END) DESC, username LIMIT 1),
roles AS (SELECT DISTINCT group_name FROM user_grants JOIN one USING (username) WHERE is_active = 1)
SELECT 'Finance' AS dataset, journal_id AS row_id, posting_date AS row_date, net_amount AS amount FROM finance
WHERE 'Finance_Global' IN (SELECT group_name FROM roles) OR region IN (SELECT {_REGION_OF_ROLE_SQL} FROM roles WHERE {_REGION_OF_ROLE_SQL} IS NOT NULL)
UNION ALL SELECT 'Risk', risk_event_id, event_date, impact_amount FROM risk
WHERE severity IN ('High', 'Critical') AND 'Risk_ReadOnly' IN (SELECT group_name FROM roles)
UNION ALL SELECT 'Operations', o.operation_id, o.operation_date, o.total_cost FROM ops_rows o
JOIN facilities f ON f.facility_id = o.facility_id JOIN one ON f.facility_email = one.username
WHERE 'Operations_Plant' IN (SELECT group_name FROM roles)"""

USER_ACCESS_PARITY_SQL = f"""WITH {FINANCE_CTE},
g AS (SELECT * FROM user_grants WHERE is_active = 1),
users AS (SELECT username, bool_or(coalesce(group_name = 'Finance_Global', false)) AS sees_all FROM g GROUP BY 1),
rows_of AS (SELECT region, count(*) AS n FROM finance GROUP BY 1),
seen AS (
  SELECT u.username, r.n,
         u.sees_all OR EXISTS (SELECT 1 FROM g WHERE g.username = u.username AND g.region = r.region) AS legacy,
         u.sees_all OR EXISTS (SELECT 1 FROM g WHERE g.username = u.username AND {_REGION_OF_ROLE_SQL} = r.region) AS new
  FROM users u CROSS JOIN rows_of r)
SELECT u.username, CAST(coalesce(sum(n) FILTER (legacy), 0) AS BIGINT) AS legacy_rows, CAST(coalesce(sum(n) FILTER (new), 0) AS BIGINT) AS new_rows,
       CAST(coalesce(sum(n) FILTER (legacy AND NOT new), 0) AS BIGINT) AS lost_rows,
       CAST(coalesce(sum(n) FILTER (new AND NOT legacy), 0) AS BIGINT) AS gained_rows,
       coalesce(sum(n) FILTER (legacy <> new), 0) = 0 AS passed
FROM users u LEFT JOIN seen s ON s.username = u.username GROUP BY 1"""


def secured_finance(wh: Warehouse, username: str | None) -> DataFrame:
    """The finance dataset of one user, limited to the regions that the grants list for them.

    Divisions of other regions go first, and their ledger lines with them, so no
    running total or previous amount gives away a hidden line. A user without regions, or None, gets no rows.
    """
    regions = S.active_grants(wh.user_grants).where(F.col("region").isNotNull()).select("username", "region")
    mine = S.entitled_rows(wh.divisions, regions, username, on="region").select(*wh.divisions.columns)
    return D.finance_dataset(wh.gl_entries, wh.accounts, wh.cost_centers, mine, wh.budget_lines)


def user_secured_finance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The finance dataset as the user with the most regions sees it."""
    wh = Warehouse(spark, base_dir)
    return secured_finance(wh, S.with_most(wh.user_grants, "region"))


def permitted_rows(wh: Warehouse, username: str | None) -> DataFrame:
    """(dataset, row_id, row_date, amount) of every dataset row that one of the user's roles allows.

    Several roles on one dataset show a row once; repeated rows of a dataset all stay. Plant users see the
    operations of all facilities whose contact email is their login. Without roles there are no rows.
    """
    roles = S.principal_roles(wh.user_grants, username) if username else []
    own = S.principal_role(wh.facilities, "facility_email", username if S.PLANT_ROLE in roles else None)
    finance = D.finance_base(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions, wh.budget_lines)
    seen = {
        S.FINANCE: (S.visible_rows(finance, S.FINANCE, roles), "journal_id", "posting_date", "net_amount"),
        S.RISK: (S.visible_rows(D.risk_base(wh.risk_events, wh.divisions), S.RISK, roles), "risk_event_id", "event_date", "impact_amount"),
        S.OPERATIONS: (D.operations_base(wh.operations_log, wh.products, own, wh.divisions), "operation_id", "operation_date", "total_cost"),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(dataset).alias("dataset"), F.col(row_id).alias("row_id"), F.col(day).alias("row_date"), F.col(amount).alias("amount"))
        for dataset, (rows, row_id, day, amount) in seen.items()
    ])


def user_permitted_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the three datasets that the user with the most security roles may see."""
    wh = Warehouse(spark, base_dir)
    known = wh.user_grants.withColumn("role", F.when(F.col("group_name").isin(*S.ROLES), F.col("group_name")))
    return permitted_rows(wh, S.with_most(known, "role"))


def user_access_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active user, finance rows seen by listed regions against those that regional roles allow.

    The dataset is counted once per region; users meet these few counts, never single rows.
    """
    wh = Warehouse(spark, base_dir)
    grants = S.active_grants(wh.user_grants)
    per_region = D.finance_base(wh.gl_entries, wh.accounts, wh.cost_centers, wh.divisions, wh.budget_lines).groupBy("region").count()
    role_region = F.create_map(*[F.lit(x) for pair in S.REGION_ROLES.items() for x in pair])[F.col("group_name")]
    ways = F.array(
        F.struct(F.col("region"), F.lit(1).alias("legacy"), F.lit(0).alias("new")),
        F.struct(role_region.alias("region"), F.lit(0).alias("legacy"), F.lit(1).alias("new")),
    )
    seen = (
        grants.select("username", F.inline(ways)).groupBy("username", "region").agg(F.max("legacy").alias("legacy"), F.max("new").alias("new"))
        .join(per_region, "region")
        .groupBy("username")
        .agg(*[F.sum(F.col("count") * share).alias(name) for name, share in (
            ("legacy", F.col("legacy")), ("new", F.col("new")), ("both", F.col("legacy") * F.col("new")))])
    )
    users = grants.groupBy("username").agg(F.max(F.coalesce(F.col("group_name") == S.GLOBAL_ROLE, F.lit(False))).alias("sees_all"))
    every = per_region.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("every"))
    legacy, new, both = (
        F.when(F.col("sees_all"), F.col("every")).otherwise(F.coalesce(name, F.lit(0))).cast("bigint") for name in ("legacy", "new", "both")
    )
    return users.join(seen, "username", "left").crossJoin(F.broadcast(every)).select(
        "username", legacy.alias("legacy_rows"), new.alias("new_rows"), (legacy - both).alias("lost_rows"), (new - both).alias("gained_rows"),
        ((legacy == both) & (new == both)).alias("passed"),
    )
