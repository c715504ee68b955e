"""A Spark session configured for the roster jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast, skew-join
# splitting, partition coalescing, rebalanced writes), UTC for timestamp
# arithmetic, and RocksDB state for streaming deduplication.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rosterline", **conf: str) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS`` overlaid by ``conf``.

    Dots in setting names may be written as underscores in ``conf`` keys
    (``spark_sql_shuffle_partitions="64"``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**SESSION_DEFAULTS, **{k.replace("_", "."): v for k, v in conf.items()}}
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 << 20, cores: int = 1) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for jobs over ``input_bytes`` of source data.

    Aims at ``target_bytes`` per shuffle partition (before adaptive execution
    coalesces small ones and splits skewed ones), and at least two waves of tasks
    over ``cores``. For 100 TB of input this gives about 800,000 partitions.
    """
    return max(2 * cores, -(-input_bytes // target_bytes))


def size_shuffles(spark: SparkSession, input_bytes: int) -> int:
    """Set the session's shuffle partitions from the input size and the cluster's default parallelism."""
    n = shuffle_partitions_for(input_bytes, cores=spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
