"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

#: Settings every clicklake session should carry. Times in the data are UTC;
#: adaptive execution re-plans joins at run time (broadcasting a side only
#: when its measured size is under the threshold) and splits skewed
#: partitions of hot products and users.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Session setting naming the shared folder for job outputs.
OUTPUT_DIR_CONF = "spark.clicklake.outputDir"


def build_session(
    master: str | None = None,
    app_name: str = "clicklake",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir`` or a folder set
    through ``setCheckpointDir``). Only when neither is set does this set one
    of its own, below the warehouse folder, which is shared storage on a
    cluster just as it is a local folder in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_slash(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return _strip_slash(sc.getCheckpointDir() or configured)


def materialize(df):
    """Computes a small derived table once and cuts its lineage.

    The rows are written to the cluster's checkpoint folder (see
    :func:`checkpoint_dir`), so later uses read them back instead of
    recomputing them from the large tables they came from, and a lost
    executor does not force that recomputation either.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Shared folder for path-based outputs, models and stream checkpoints.

    ``spark.clicklake.outputDir`` when set, else a folder beside the
    checkpoints (both must live on storage every executor can reach).
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return _strip_slash(configured)
    return checkpoint_dir(spark).rsplit("/", 1)[0] + "/_clicklake"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
