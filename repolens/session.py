"""Spark session settings the library relies on.

``build_session`` is a convenience for scripts and tests; library functions
take the caller's session and call ``configure`` on it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs.
#  - UTC: week buckets and timestamp parsing are defined in UTC.
#  - LAST_WIN: a package.json object may repeat a key; the last value counts.
#  - duplicate JSON keys in result files: the last value counts.
#  - AQE with skew-join splitting: one monorepo can hold a large share of all
#    files, so skewed join partitions are split at run time.
#  - Arrow batches bounded in bytes: files and texts differ in length by orders of
#    magnitude, so a bound on rows alone does not bound a Python worker's memory.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library's expressions depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "repolens", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's settings; for scripts and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Persistent tables, published datasets and streaming checkpoints live
    below it, so every executor can reach them and they survive executor
    loss. On a cluster the setting must be present. Only in local mode, where
    one machine runs every task, is a fresh temporary folder used and
    recorded in the session when the setting is absent.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
        import tempfile

        root = tempfile.mkdtemp(prefix="repolens-")
        spark.conf.set("spark.checkpoint.dir", root)
    root = root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd")
    return root
