"""SparkSession defaults for the CLI and local development."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has column statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers avoid a sort when writing only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Micro-batches repeat the same plans, so cache generated code and share it across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    local_cores: int | None = None, work_dir: str | None = None
) -> SparkSession:
    """Return the session configured by `spark-submit`, or a local one if `local_cores` is set.

    `work_dir` is the shared directory for intermediate tables. It is used only if the cluster
    has no checkpoint directory configured.
    """
    builder = SparkSession.builder.appName("changewake").config(map=_DEFAULT_SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", str(local_cores))
            .config("spark.driver.memory", "8g")
        )
    spark = builder.getOrCreate()
    if work_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir)
    return spark
