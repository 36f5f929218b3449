"""Declared schemas of the warehouse tables.

Every read goes through one of these, so a changed upstream file fails at the
scan instead of silently changing a type. Money is ``decimal(15,2)``, dates are
``date`` and load times are UTC instants (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GL_ENTRIES = _schema(
    ("journal_id", StringType()),
    ("posting_date", DateType()),
    ("date_key", IntegerType()),
    ("account_id", IntegerType()),
    ("account_code", StringType()),
    ("cost_center_id", IntegerType()),
    ("division_id", IntegerType()),
    ("debit_amount", MONEY),
    ("credit_amount", MONEY),
    ("net_amount", MONEY),
    ("source_system", StringType()),
    ("batch_id", StringType()),
    ("is_reversed", BooleanType()),
    ("is_template", BooleanType()),
    ("vendor_id", LongType()),
    ("invoice_date", DateType()),
    ("description", StringType()),
    ("loaded_at", TimestampType()),
)

BUDGET_LINES = _schema(
    ("account_code", StringType()),
    ("cost_center_name", StringType()),
    ("budget_month", DateType()),
    ("budget_version", StringType()),
    ("budget_amount", MONEY),
    ("forecast_amount", MONEY),
    ("loaded_at", TimestampType()),
)

RISK_EVENTS = _schema(
    ("risk_event_id", StringType()),
    ("event_date", DateType()),
    ("date_key", IntegerType()),
    ("division_id", IntegerType()),
    ("risk_category", StringType()),
    ("risk_subcategory", StringType()),
    ("severity", StringType()),
    ("probability_score", MONEY),
    ("impact_amount", MONEY),
    ("status", StringType()),
    ("owner", StringType()),
    ("reported_at", TimestampType()),
)

OPERATIONS_LOG = _schema(
    ("operation_id", StringType()),
    ("operation_type", StringType()),
    ("operation_date", DateType()),
    ("date_key", IntegerType()),
    ("product_id", LongType()),
    ("facility_id", LongType()),
    ("division_id", IntegerType()),
    ("quantity", IntegerType()),
    ("unit_cost", MONEY),
    ("total_cost", MONEY),
    ("status", StringType()),
    ("quality_score", MONEY),
    ("defect_count", IntegerType()),
)

ACCOUNTS = _schema(
    ("account_id", IntegerType()),
    ("account_code", StringType()),
    ("account_name", StringType()),
    ("account_type", StringType()),
    ("account_group", StringType()),
)

COST_CENTERS = _schema(
    ("cost_center_id", IntegerType()),
    ("cost_center_name", StringType()),
    ("department", StringType()),
    ("business_function", StringType()),
)

DIVISIONS = _schema(
    ("division_id", IntegerType()),
    ("division", StringType()),
    ("region", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_line", StringType()),
)

FACILITIES = _schema(
    ("facility_id", LongType()),
    ("facility_name", StringType()),
    ("facility_type", StringType()),
    ("facility_email", StringType()),
)

USER_GRANTS = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("display_name", StringType()),
    ("is_active", IntegerType()),
    ("group_name", StringType()),
    ("region", StringType()),
    ("assigned_date", DateType()),
)

REPORT_INVENTORY = _schema(
    ("report_name", StringType()),
    ("subject_area", StringType()),
    ("target_dataset", StringType()),
    ("status", StringType()),
    ("owner", StringType()),
    ("priority", StringType()),
    ("validation_status", StringType()),
    ("notes", StringType()),
)

COLUMN_MAP = _schema(
    ("subject_area", StringType()),
    ("presentation_table", StringType()),
    ("presentation_column", StringType()),
    ("logical_column", StringType()),
    ("data_type", StringType()),
    ("target_dataset", StringType()),
    ("target_column", StringType()),
    ("migration_status", StringType()),
)

# Legacy-model metadata tables read by the catalog listings.
PHYSICAL_TABLES = _schema(
    ("table_id", LongType()),
    ("schema_name", StringType()),
    ("table_name", StringType()),
    ("connection_pool", StringType()),
)

PHYSICAL_COLUMNS = _schema(
    ("table_id", LongType()),
    ("column_name", StringType()),
    ("data_type", StringType()),
    ("nullable", BooleanType()),
    ("ordinal_position", IntegerType()),
)

LOGICAL_TABLE_SOURCES = _schema(
    ("logical_table_name", StringType()),
    ("physical_table_name", StringType()),
    ("join_type", StringType()),
    ("join_expression", StringType()),
    ("aggregation_rule", StringType()),
)

PHYSICAL_JOINS = _schema(
    ("join_name", StringType()),
    ("left_table", StringType()),
    ("right_table", StringType()),
    ("join_type", StringType()),
    ("join_expression", StringType()),
    ("cardinality", StringType()),
)

SECURITY_GROUPS = _schema(
    ("group_id", LongType()),
    ("group_name", StringType()),
    ("group_description", StringType()),
)

SECURITY_FILTERS = _schema(
    ("group_id", LongType()),
    ("subject_area_name", StringType()),
    ("filter_table", StringType()),
    ("filter_column", StringType()),
    ("filter_expression", StringType()),
    ("filter_type", StringType()),
    ("is_active", IntegerType()),
)

INIT_BLOCKS = _schema(
    ("init_block_id", LongType()),
    ("init_block_name", StringType()),
    ("sql_query", StringType()),
    ("connection_pool", StringType()),
    ("execution_order", IntegerType()),
)

INIT_VARIABLES = _schema(
    ("init_block_id", LongType()),
    ("variable_name", StringType()),
    ("default_value", StringType()),
)

VENDORS = _schema(
    ("vendor_id", LongType()),
    ("vendor_name", StringType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "gl_entries": GL_ENTRIES,
    "budget_lines": BUDGET_LINES,
    "risk_events": RISK_EVENTS,
    "operations_log": OPERATIONS_LOG,
    "accounts": ACCOUNTS,
    "cost_centers": COST_CENTERS,
    "divisions": DIVISIONS,
    "products": PRODUCTS,
    "facilities": FACILITIES,
    "user_grants": USER_GRANTS,
    "report_inventory": REPORT_INVENTORY,
    "column_map": COLUMN_MAP,
    "physical_tables": PHYSICAL_TABLES,
    "physical_columns": PHYSICAL_COLUMNS,
    "logical_table_sources": LOGICAL_TABLE_SOURCES,
    "physical_joins": PHYSICAL_JOINS,
    "security_groups": SECURITY_GROUPS,
    "security_filters": SECURITY_FILTERS,
    "init_blocks": INIT_BLOCKS,
    "init_variables": INIT_VARIABLES,
    "vendors": VENDORS,
}
