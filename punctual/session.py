"""Session settings and shared folders.

Jobs read and write under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by every executor, so tables,
models and checkpoints written there survive the loss of an executor.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "punctual", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Jobs compute instants and local dates assuming the session zone is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from the session's checkpoint setting.

    The configured ``spark.checkpoint.dir`` is stable across applications, so tables,
    models and stream checkpoints written under it are found by later jobs; without it
    the context's checkpoint folder (set with ``setCheckpointDir``) is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def dataset_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A folder under the shared dir for one input dataset and one version of these jobs."""
    from punctual import __version__

    tag = hashlib.md5(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark), "punctual", __version__, tag, *parts])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (like ``--py-files``), once per context."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="punctual-pyfiles-"), "punctual.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("punctual", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)
