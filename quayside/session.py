"""Session settings and shared working locations."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock, adaptive execution with skew splitting and
# runtime broadcast decisions, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quayside", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the package's default settings.

    ``master`` is only set when given, so cluster launches keep the submitter's choice.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    share_package(spark)
    return spark


# Applications whose executors have the package.
_SHARED: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, which import it to run its Python steps."""
    application = spark.sparkContext.applicationId
    if application not in _SHARED:
        package = os.path.dirname(os.path.abspath(__file__))
        if os.path.isdir(package):  # else it came in a ZIP file, which Spark has sent already
            archive = shutil.make_archive(
                os.path.join(tempfile.mkdtemp(prefix="quayside-"), "quayside"), "zip",
                os.path.dirname(package), os.path.basename(package))
            spark.sparkContext.addPyFile(archive)
        _SHARED.add(application)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that need to cut lineage or keep intermediate tables write below this folder, never
    to a machine-local temporary folder. It is read from ``spark.checkpoint.dir`` (or the
    context's checkpoint directory). A session on one machine that names none uses a folder
    inside its warehouse location; a cluster must name one.
    """
    share_package(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
