"""Session settings and shared-folder helpers.

The library never creates its own session: every job takes the caller's
``SparkSession``.  ``recommended_conf`` lists the settings the jobs are tuned
for (adaptive execution with skew-join splitting, UTC session time), and
``local_session`` builds a small local session with them for tests and
command-line use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins at runtime: a side that turns out
    # small is broadcast, a skewed partition (one hot package can hold a large
    # share of all reports) is split across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for; apply them when building a session."""
    return dict(RECOMMENDED_CONF)


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the recommended settings and the web UI off.

    Python workers of a local session inherit this process's environment, so
    the package root is put on ``PYTHONPATH`` before the JVM starts.
    """
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_ROOT not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([PACKAGE_ROOT, *paths])
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("pkgtrace")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Iterative jobs cut lineage and streaming jobs keep their state here, so it
    must be storage every executor sees.  The folder comes from
    ``spark.checkpoint.dir`` (or the directory set on the context); there is
    no fallback to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and continue from it.

    Used between stages of a long pipeline (audit, then candidates, then
    verification): later stages read the stored rows instead of re-running
    and re-optimizing the whole plan above them, and a lost executor costs
    only the stage it was running.  The folder is the session's
    ``spark.checkpoint.dir``; there is no machine-local fallback.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(base)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new shared folder and read from there, so that later plans know its size."""
    folder = shared_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Make ``pkgtrace`` importable by the Python workers of a running session.

    Deployments pass the package with ``--py-files``; this is for sessions
    built elsewhere (notebooks, test harnesses).  The zip is written once per
    context to a fresh folder and shipped with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_pkgtrace_shipped", False):
        return
    folder = tempfile.mkdtemp(prefix="pkgtrace-code-")
    archive = os.path.join(folder, "pkgtrace.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        base = os.path.join(PACKAGE_ROOT, "pkgtrace")
        for dirpath, _, files in os.walk(base):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, PACKAGE_ROOT))
    sc.addPyFile(archive)
    sc._pkgtrace_shipped = True
