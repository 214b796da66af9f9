"""Session settings the engine expects."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session should carry: adaptive execution (runtime coalescing,
# skew-join splitting and broadcast conversion from measured sizes), UTC
# wall-clock timestamps, and Arrow for the few Python steps.
ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "walletscope") -> SparkSession:
    """A local-mode session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in ENGINE_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
