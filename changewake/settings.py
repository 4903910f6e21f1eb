"""Size thresholds for tuning physical plans. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer threshold that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side with more rows than this is shuffled instead of broadcast.
BROADCAST_ROWS = Limit("spark.changewake.broadcastRows", 500_000)
# A join side is also shuffled if its string and array columns exceed this many bytes.
BROADCAST_BYTES = Limit("spark.changewake.broadcastBytes", 64 * 1024**2)
# Minimum rows per chunk when splitting hot keys.
MIN_CHUNK_ROWS = Limit("spark.changewake.minChunkRows", 25_000)
# Maximum distinct values sorted in a single window when computing a percentile.
SORTED_VALUES = Limit("spark.changewake.sortedValues", 250_000)
# Number of graph edges that one task holds in memory.
EDGES_PER_TASK = Limit("spark.changewake.edgesPerTask", 2_000_000)
# Maximum rows per task in each batch when processing an ordered backlog.
BATCH_ROWS_PER_TASK = Limit("spark.changewake.batchRowsPerTask", 2_000_000)


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_files_per_batch(spark: SparkSession) -> int:
    """Return a micro-batch file count that gives each task a few files."""
    return 4 * get_shuffle_task_count(spark)
