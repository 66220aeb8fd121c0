"""Spark session settings."""

from pyspark.sql import SparkSession

# Tuning settings the jobs rely on. They affect query execution, never results.
JOB_SETTINGS = {
    # Offers and pages compress 10x or more, especially a hot key's rows, so even a small input justifies a task.
    # Broadcast based on file size only when the file is tiny; otherwise let AQE decide from the runtime size.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Keep input splits small: a task that averages offers builds a hash table about 10x the size of its split.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Split skewed join partitions above twice the median size, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every build-side partition is small at runtime, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Most aggregations here have nearly as many groups as rows, so the small first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # A page body can be hundreds of kilobytes, and a task holds a whole batch of rows in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Python workers also hold a whole Arrow batch in memory, which would otherwise reach 10,000 pages on large inputs.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Keep streaming state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional settings for sessions created by this library. Also recommended for externally created sessions.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has min/max statistics, which let streaming jobs skip files by time range.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above 2,000 partitions, Spark would otherwise report average block sizes, hiding skew from a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` without overriding values already set on the session."""
    missing = {
        key: value
        for key, value in JOB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if "spark.sql.autoBroadcastJoinThreshold" not in missing:
        # Let a user-defined broadcast threshold apply to AQE too.
        missing.pop("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    for key, value in missing.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("offerlens").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
