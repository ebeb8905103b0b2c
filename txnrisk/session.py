"""SparkSession setup for the CLI. Library functions work with any session they are given."""

from pyspark.sql import SparkSession

# These settings reduce the overhead per micro-batch and loop iteration without affecting results.
SESSION_SETTINGS = {
    # Do not record the Python call site of every expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache all generated code, and share it with each streaming query's cloned session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(app_name: str) -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
