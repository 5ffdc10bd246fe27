"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster, ``master`` and the checkpoint folder come from the
    submitting environment; nothing here overrides them.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Jobs that cut lineage write there, never to a machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def recursive_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """A recursive query over the given frames, as deep and as large as the data makes it.

    Spark stops recursion at 100 levels and a million rows by default. Both limits are lifted for
    the session, as they are read only when the query runs; ``query`` must end by itself.
    """
    for limit in ("spark.sql.cteRecursionLevelLimit", "spark.sql.cteRecursionRowLimit"):
        spark.conf.set(limit, "-1")
    return spark.sql(query, **frames)
