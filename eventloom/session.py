"""A Spark session preconfigured for eventloom jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default of 100 is enough for mapped paths 16 levels deep, but not 32.
    "spark.sql.analyzer.maxIterations": "1000",
    # Spark copies a VARIANT recursively, so deeply nested messages can overflow the default stack.
    "spark.driver.defaultJavaOptions": "-Xss8m",
    "spark.executor.defaultJavaOptions": "-Xss8m",
    # A consumer micro-batch compiles more classes than the default 100 cached for the next one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the IDs seen, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with `SETTINGS`, overridden by `settings`.

    If `master` is omitted, spark-submit determines it.
    """
    builder = SparkSession.builder.appName("eventloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
