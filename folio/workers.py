"""Making the package importable in Python workers.

Steps that run Python on executors (file tokenising, subword encoding,
vector conversion) call :func:`ship_package` first. When the package is
already installed on the executors (``--py-files`` or an image), shipping
is harmless; otherwise it sends a zip of the package once per session.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="folio-pkg-"), "folio.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    return target


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    sc.addPyFile(_package_zip())
    _SHIPPED.add(key)
