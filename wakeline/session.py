"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Deduplication keeps two days of state, which may not fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A micro-batch generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every AQE stage, and the default format is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Running many small jobs puts pressure on the code cache and GC. Without its native library, Hadoop also spawns a
# process for every local file it creates.
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=600m"
if sys.platform == "linux":
    _LOCAL_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"

_LOCAL_MODE_SETTINGS = {
    "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
    # Past the default of 32 paths, Spark runs a listing job with one task per path, which only helps on a cluster.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to `spark-submit`.

    The library works with any session; these settings do not affect results.
    """
    is_local = master is not None and master.partition("[")[0] == "local"
    spark_conf = {
        **_DEFAULTS,
        **(_LOCAL_MODE_SETTINGS if is_local else {}),
        **(overrides or {}),
    }
    builder = SparkSession.builder.appName("wakeline").config(map=spark_conf)
    return (builder.master(master) if master else builder).getOrCreate()
