"""A SparkSession configured for the warehouse jobs, for scripts and tests.

The jobs work with any session; these settings are the ones the plans are tuned for:
adaptive execution (runtime broadcast decisions, partition coalescing, skew-join
splitting), UTC timestamps and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "panelhouse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings. Without ``master`` or ``shuffle_partitions``,
    the deployment's own settings hold."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**RECOMMENDED_CONF, **(extra or {})}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
