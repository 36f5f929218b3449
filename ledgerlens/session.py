"""Session settings the reporting jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every reporting job benefits from: adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew-join splitting), UTC
# session time so load timestamps read the same everywhere, ANSI SQL, and a
# disk-backed state store so streaming deduplication state can outgrow memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder(app_name: str = "ledgerlens", master: str | None = None, **conf: str):
    """A ``SparkSession.Builder`` with the recommended settings and any overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(key, value)
    return b
