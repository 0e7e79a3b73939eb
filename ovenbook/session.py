"""SparkSession configuration for the CLI. Every job also accepts a caller-provided session."""

from pyspark.sql import SparkSession

# None of these settings is required for correctness.
_SETTINGS = {
    # Long-running streams create checkpoints in every micro-batch, which would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs a dozen calls into the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # ICU's case mapping tables take several seconds to load in every JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Iterative jobs reuse the same generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """A builder that leaves the master, memory, jars and ``spark.checkpoint.dir`` to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)
