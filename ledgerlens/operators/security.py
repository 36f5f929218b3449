"""Row-level security: roles, principals, entitlements and role audits.

A role is a named predicate on one dataset. A user holds roles through group
memberships; several roles on one dataset combine by OR and no role means no
rows. Matching is exact (case and blanks matter). These filters decide what a
report shows; they are not an access boundary against someone who holds the
Spark session.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.checks import hash_halves, row_hash

FINANCE, RISK, OPERATIONS = "Finance", "Risk", "Operations"

# Regional finance roles and the region each one sees.
REGION_ROLES = {
    "Finance_NA": "North America",
    "Finance_EMEA": "EMEA",
    "Finance_APAC": "APAC",
}
GLOBAL_ROLE = "Finance_Global"
RISK_ROLE = "Risk_ReadOnly"
RISK_VISIBLE_SEVERITIES = ("High", "Critical")
PLANT_ROLE = "Operations_Plant"

ROLE_DATASETS = {
    "Finance_NA": FINANCE,
    "Finance_EMEA": FINANCE,
    "Finance_APAC": FINANCE,
    GLOBAL_ROLE: FINANCE,
    RISK_ROLE: RISK,
    PLANT_ROLE: OPERATIONS,
}
ROLES = tuple(ROLE_DATASETS)


@dataclass(frozen=True)
class Role:
    """A named row filter on one dataset."""

    name: str
    dataset: str
    predicate: Column | None  # None sees every row


def region_predicate(role: str, region_col: str = "region") -> Column | None:
    """Predicate of a finance role: its region, or None (all rows) for the global role."""
    if role == GLOBAL_ROLE:
        return None
    return F.col(region_col) == F.lit(REGION_ROLES[role])


def regional_role(df: DataFrame, role: str, region_col: str = "region") -> DataFrame:
    """Rows a finance role may see: one region each, every row for the global role."""
    pred = region_predicate(role, region_col)
    return df if pred is None else df.where(pred)


def severity_predicate(severity_col: str = "severity") -> Column:
    return F.col(severity_col).isin(*RISK_VISIBLE_SEVERITIES)


def severity_role(df: DataFrame, severity_col: str = "severity") -> DataFrame:
    """Rows the read-only risk role may see: High and Critical events, exact spelling."""
    return df.where(severity_predicate(severity_col))


def principal_role(df: DataFrame, column: str, principal: str) -> DataFrame:
    """Rows whose ``column`` equals the logged-in principal exactly."""
    return df.where(F.col(column) == F.lit(principal))


def entitled_rows(
    df: DataFrame, entitlements: DataFrame, principal: str, on: str, user_col: str = "username"
) -> DataFrame:
    """Rows whose ``on`` value is among the principal's entitlements in a bridge table."""
    mine = entitlements.where(F.col(user_col) == F.lit(principal)).select(on).distinct()
    return df.join(mine, on, "left_semi")


def with_most(grants: DataFrame, column: str) -> str | None:
    """The active user with the most different values in ``column``; of equals, the first by name. None without users."""
    counts = active_grants(grants).groupBy("username").agg(F.count_distinct(column).alias("n"))
    first = counts.orderBy(F.desc("n"), "username").first()
    return first["username"] if first else None


def secure_fact(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], predicate: Column) -> DataFrame:
    """Carry a dimension's filter to its fact table through a semi join on ``key``."""
    return fact.join(dim.where(predicate).select(key if isinstance(key, str) else list(key)), key, "left_semi")


def active_grants(grants: DataFrame) -> DataFrame:
    """Grant rows of active users (``is_active = 1``)."""
    return grants.where(F.col("is_active") == F.lit(1))


def user_roles(grants: DataFrame) -> DataFrame:
    """Distinct (username, role, dataset) of active users holding one of the six roles exactly."""
    mapping = None
    for role, dataset in ROLE_DATASETS.items():
        cond = F.col("group_name") == F.lit(role)
        mapping = F.when(cond, dataset) if mapping is None else mapping.when(cond, dataset)
    return (
        active_grants(grants)
        .where(F.col("group_name").isin(*ROLES))
        .select("username", F.col("group_name").alias("role"), mapping.alias("dataset"))
        .distinct()
    )


def plant_users(grants: DataFrame) -> DataFrame:
    """Distinct usernames of active users in the plant role."""
    return (
        active_grants(grants)
        .where(F.col("group_name") == F.lit(PLANT_ROLE))
        .select("username")
        .distinct()
    )


def plant_facility_access(grants: DataFrame, facilities: DataFrame, key: str = "facility_name") -> DataFrame:
    """Distinct (username, facility ``key``) pairs: facilities whose contact email is the login.

    A shared mailbox grants all its facilities; a NULL email matches nobody.
    """
    fac = facilities.where(F.col("facility_email").isNotNull()).select(key, "facility_email").distinct()
    users = plant_users(grants)
    return fac.join(users, fac["facility_email"] == users["username"], "inner").select("username", key).distinct()


def plant_facilities(grants: DataFrame, facilities: DataFrame, key: str = "facility_name") -> DataFrame:
    """Distinct facility ``key`` values some active plant user may see."""
    return plant_facility_access(grants, facilities, key).select(key).distinct()


def finance_role_tags(region_col: str | Column = "region") -> Column:
    """Array of finance roles that see a row: its regional role, if any, and the global role."""
    region_value = F.col(region_col) if isinstance(region_col, str) else region_col
    regional = [F.when(region_value == F.lit(region), F.lit(role)) for role, region in REGION_ROLES.items()]
    return F.array_compact(F.array(*regional, F.lit(GLOBAL_ROLE)))


def role_rows(df: DataFrame, tags: Column, role_col: str = "role") -> DataFrame:
    """One row per (row, role that sees it); rows no role sees vanish."""
    return df.withColumn(role_col, F.explode(tags))


def visible_row_counts(
    finance_counts: DataFrame,
    risk_visible: DataFrame,
    plant_counts: DataFrame,
    grants: DataFrame,
) -> DataFrame:
    """Rows each active user may see per dataset, from pre-aggregated counts.

    ``finance_counts`` has (region, rows), one row per region value, NULL
    included; ``risk_visible`` has (rows), the count the risk role sees;
    ``plant_counts`` has (facility_email, rows). Roles on one dataset combine
    by OR: a global finance user sees every row once, a regional user the sum
    over their distinct regions. The fact tables are aggregated before this
    step, so no user is ever joined to individual rows; every join here is an
    equi-join on a role or login.
    """
    users = active_grants(grants).select("username").distinct()
    roles = user_roles(grants)
    # Rows per finance role: each region's rows count for its role and the global role.
    finance_roles = (
        finance_counts.select(F.explode(finance_role_tags("region")).alias("role"), "rows")
        .groupBy("role")
        .agg(F.sum("rows").alias("rows"))
    )
    risk_roles = risk_visible.select(F.lit(RISK_ROLE).alias("role"), "rows")
    role_counts = finance_roles.unionByName(risk_roles)
    held = roles.where(F.col("role") != F.lit(PLANT_ROLE)).join(role_counts, "role", "left")
    is_global = F.col("role") == F.lit(GLOBAL_ROLE)
    by_role = held.groupBy("username", "dataset").agg(
        F.when(
            F.count_if(is_global) > 0, F.max(F.when(is_global, F.col("rows")))
        ).otherwise(F.sum("rows")).alias("rows")
    )
    plant = (
        roles.where(F.col("role") == F.lit(PLANT_ROLE))
        .select("username", "dataset")
        .join(plant_counts, F.col("username") == F.col("facility_email"), "inner")
        .groupBy("username", "dataset")
        .agg(F.sum("rows").alias("rows"))
    )
    seen = by_role.unionByName(plant)
    every = users.withColumn("dataset", F.explode(F.array(F.lit(FINANCE), F.lit(RISK), F.lit(OPERATIONS))))
    return every.join(seen, ["username", "dataset"], "left").select(
        "username", "dataset", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("visible_rows")
    )


def principal_roles(grants: DataFrame, principal: str) -> list[str]:
    """The security roles one user holds (at most six names), resolved from the grants."""
    rows = user_roles(grants).where(F.col("username") == F.lit(principal)).select("role").collect()
    return sorted({r["role"] for r in rows})


def visible_rows(
    df: DataFrame,
    dataset: str,
    roles: Sequence[str],
    principal: str | None = None,
    facilities: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``dataset`` that a user holding ``roles`` may see.

    Role filters on one dataset combine by OR; the global finance role sees
    every finance row; a user with no role on the dataset sees nothing. The
    plant role needs the principal and the facilities table: it keeps rows of
    facilities whose contact email is exactly the principal's login.
    """
    mine = [r for r in roles if ROLE_DATASETS.get(r) == dataset]
    if GLOBAL_ROLE in mine:
        return df
    preds = [region_predicate(r) for r in mine if r in REGION_ROLES]
    if RISK_ROLE in mine:
        preds.append(severity_predicate())
    if PLANT_ROLE in mine:
        if principal is None or facilities is None:
            raise ValueError("the plant role needs the principal and the facilities table")
        own = facilities.where(F.col("facility_email") == F.lit(principal)).select("facility_name").distinct()
        return df.join(own, "facility_name", "left_semi")
    return df.where(any_of(preds))


def bag_difference(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str],
    group: Column | None = None,
    expand: Column | None = None,
    batches: int = 1 << 16,
) -> DataFrame:
    """Per group, rows in the source bag beyond the target's and the reverse.

    Each side is first summed up: its rows fall into ``batches`` by a hash of the compared columns, and a batch
    has a count and a checksum (the sum of another 64-bit hash of its rows). Only rows of batches that differ are
    compared themselves, so two equal sides send checksums across the network and no rows. The rows are
    tagged +1/-1 and grouped by the compared columns (NULL equals NULL). ``expand``, an
    array expression over ``__group`` and the compared columns, can name
    several groups a distinct row counts for (such as a regional and the
    global role); it is applied to the grouped rows. Returns (group, source_only_rows, target_only_rows).
    """
    g = group if group is not None else F.lit("all")
    compared = ["__group", *columns]
    both = source.select(g.alias("__group"), *columns, F.lit(1).alias("__w")).unionByName(
        target.select(g.alias("__group"), *columns, F.lit(-1).alias("__w"))
    ).withColumn("__batch", F.pmod(row_hash(compared), F.lit(batches)).cast("int"))
    checksums = [F.sum(half * F.col("__w")) != 0 for half in hash_halves(row_hash(compared, salt=1))]
    differs = (F.sum("__w") != 0) | checksums[0] | checksums[1]
    differing = both.groupBy("__batch").agg(differs.alias("__differs")).where("__differs").select("__batch")
    found = source.sparkSession.createDataFrame(differing.collect(), differing.schema)  # ``batches`` numbers at most
    suspects = both.join(F.broadcast(found), "__batch", "left_semi")
    net = suspects.groupBy(*compared).agg(F.sum("__w").alias("__net"))
    if expand is not None:
        net = net.select(F.explode(expand).alias("__group"), "__net")
    return net.groupBy("__group").agg(
        F.sum(F.greatest(F.col("__net"), F.lit(0))).cast("bigint").alias("source_only_rows"),
        F.sum(F.greatest(-F.col("__net"), F.lit(0))).cast("bigint").alias("target_only_rows"),
    )


def any_of(preds: Sequence[Column]) -> Column:
    """OR of predicates; False when there are none (no role means no rows)."""
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)
