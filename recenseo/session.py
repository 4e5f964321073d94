"""Recommended Spark settings for census jobs.

The jobs rely on adaptive execution for three things: turning a shuffle
join into a broadcast once a side is measured small, splitting a skewed
partition of a join (a tract key repeated across many rows lands in one
partition otherwise), and coalescing small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # the territory extract is wide text; keep input splits moderate
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Applies the recommended settings to a session builder.

    ``shuffle_partitions`` sets the initial shuffle width; adaptive
    execution then coalesces it to the measured data size. Size it so one
    partition of the largest shuffle (the indicator extracts keyed by tract)
    fits an executor core's memory, roughly input bytes / 128 MB.
    """
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def apply(spark: SparkSession) -> None:
    """Applies the recommended SQL settings to a running session (runtime-settable ones only)."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
