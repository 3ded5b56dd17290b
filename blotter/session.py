"""SparkSession builder and default Spark configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs rerun the same query plans, and these exceed the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets avoid the TCP delayed-ACK wait at the end of every short Python task. Clusters
# can use them too, provided `spark.python.unix.domain.socket.dir` is set to a short enough path.
LOCAL_SPARK_CONF = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("blotter").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SPARK_CONF)
    return builder.config(map=dict(settings or {})).getOrCreate()
