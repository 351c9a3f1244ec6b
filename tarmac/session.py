"""Session construction and the shared working folder used by jobs.

Jobs that write tables (stream checkpoints, counter deltas, exported
snapshots) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage visible to every
executor; a machine-local folder would lose data when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the library.  Adaptive execution re-plans
# joins and shuffle partition counts from runtime sizes and splits skewed
# partitions; RocksDB keeps streaming state off the JVM heap, so the
# de-duplication state of a long-running feed can exceed executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "tarmac", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).

    Raises when it is unset: jobs never fall back to a local temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        # Set at runtime with SparkContext.setCheckpointDir.
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tarmac/{label}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint in the shared folder and
    return the checkpointed DataFrame, so later branches that read it do not
    recompute its plan (and a lost executor does not force a recompute)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
