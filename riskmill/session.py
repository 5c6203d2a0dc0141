"""SparkSession setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A single session needs no isolation, and disabling it avoids session class lookups when tasks compile code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from spark-submit or from ``settings``."""
    return (
        SparkSession.builder.appName("riskmill")
        .config(map=DEFAULT_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )
