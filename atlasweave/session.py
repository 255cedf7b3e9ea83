"""Session helpers: make the package importable on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _bundle_folder(spark: SparkSession) -> str:
    """Where the code bundle is written: the session's shared workspace when it is a plain
    filesystem path, else a folder of the driver's own (Spark serves the file from there)."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base and (base.startswith("file:") or "://" not in base):
        folder = os.path.join(base.removeprefix("file:"), "atlasweave", "code", spark.sparkContext.applicationId)
        os.makedirs(folder, exist_ok=True)
        return folder
    return tempfile.mkdtemp(prefix="atlasweave-")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers (once per application).

    Operators that run Python on executors (grouped pandas functions) call this, so a
    job works without installing the package on every node.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(_bundle_folder(spark), "atlasweave.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join("atlasweave", os.path.relpath(full, root)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
