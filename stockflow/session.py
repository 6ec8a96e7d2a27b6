"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (timestamps are stored
# without zone, so this only matters for date helpers), adaptive execution
# with skew-join splitting, and Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("stockflow")
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate files write below it, so the
    files survive the loss of an executor. Where the setting is absent, a local
    session gets a temporary folder, since driver and executors are then one
    process; on a cluster that would break, so the call raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockflow-work-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_MADE: set[str] = set()
_RUNS: dict[str, str] = {}


def run_folder(spark: SparkSession) -> str:
    """The folder of this application below the checkpoint root; it is deleted when the application ends."""
    application = spark.sparkContext.applicationId
    if application not in _RUNS:
        path = f"{checkpoint_root(spark)}/stockflow-{application}-{uuid.uuid4().hex[:12]}"
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        files.deleteOnExit(folder)
        _RUNS[application] = path
    return _RUNS[application]


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique name for a folder that one run of a job writes; it lasts as long as the application."""
    path = f"{run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_dir` named in this process."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by this run")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _MADE.discard(path)


class StagedTables:
    """Tables a job writes to the shared folder and reads back.

    Writing computes each table once and cuts its lineage; a lost executor
    costs no recomputation. ``drop_all_but`` removes tables of earlier rounds.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.paths = spark, label, []

    def write(self, df: DataFrame, **options: str) -> DataFrame:
        path = new_work_dir(self.spark, self.label)
        df.write.options(**options).parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_all_but(self, last: int) -> None:
        """Remove all but the ``last`` newest tables, which nothing may read any more."""
        gone = self.paths[: max(0, len(self.paths) - last)]
        for path in gone:
            remove_work_dir(self.spark, path)
        self.paths = self.paths[len(gone) :]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage.

    Used between rounds of iterative jobs so that plans stay small and a lost
    executor never forces a recomputation from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``stockflow`` importable in Python workers (once per application).

    Operators that run Python functions on executors need the package there.
    The driver zips it into a folder of its own and Spark sends the file to
    every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="stockflow-package-"), "stockflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as target:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    target.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
