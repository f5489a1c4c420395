"""A Spark session configured for checking large tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tablecheck", shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and UTC time.

    On a cluster leave ``master`` unset and let ``spark-submit`` choose; set
    ``shuffle_partitions`` so that each partition holds roughly 100-200 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Suites build many Column expressions on the driver; capturing a call
        # site for each costs a JVM round trip.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
