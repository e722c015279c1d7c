"""Session helpers: where jobs write, and the few settings the library reads."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Spark setting naming a directory with an ONNX export of the sentence model.
ENCODER_MODEL_CONF = "spark.lumenvec.encoderModel"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Written tables and checkpoints go there, so that they survive the loss of an executor.
    Only a ``local`` master without the setting gets a fresh private folder, which is then
    also registered as the checkpoint directory.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="lumenvec-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/lumenvec/{purpose}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``lumenvec`` importable in the Python workers of this application.

    Operators that run Python on executors (encoding, vector scoring) call this first.  When
    the package is installed on the executors the extra copy is harmless.  The archive is
    written once per application to the shared folder, where every executor can read it.
    """
    import os
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{shared_dir(spark)}/lumenvec/lib-{app}-{uuid.uuid4().hex[:8]}"
    if "://" in target and not target.startswith("file://"):
        staging = tempfile.mkdtemp(prefix="lumenvec-lib-")
        archive = shutil.make_archive(os.path.join(staging, "lumenvec"), "zip", os.path.dirname(package_dir), "lumenvec")
    else:
        local = target.removeprefix("file://")
        os.makedirs(local, exist_ok=True)
        archive = shutil.make_archive(os.path.join(local, "lumenvec"), "zip", os.path.dirname(package_dir), "lumenvec")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
