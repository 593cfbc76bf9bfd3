"""SparkSession factory with default configuration for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from shelfspark import runtime

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoints that are no longer referenced. Long-running jobs rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates several hundred classes, which are reused across iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``.

    The library works with any session; results do not depend on these options.
    """
    builder = SparkSession.builder.appName("shelfspark").config(
        map={**_SPARK_CONF, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in runtime.local_options(spark).items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark
