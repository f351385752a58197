"""SparkSession builder with default settings tuned for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cap file listing tasks. By default each batch subfolder of a topic would get its own task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Iterative jobs and micro-batches reuse the same generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive execution renders the plan after every stage, and the default format is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every expression doubles micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shopsignals",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with ``DEFAULT_SETTINGS``, overridden by ``settings``."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
