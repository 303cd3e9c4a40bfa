"""Where jobs keep the tables they write.

Jobs that save results take explicit target paths.  When a caller gives none,
they write under ``spark.backcast.output.dir`` if set, else under the shared
checkpoint folder named by ``spark.checkpoint.dir`` (both read from the
session), so a cluster never writes to a machine-local folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables made by costly runs: for session, job and folder, the version of the input and the tables.
_runs: dict[tuple[str, str, str], tuple[tuple, dict[str, DataFrame]]] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with its SparkContext.

    Read from ``spark.checkpoint.dir`` (or a folder already set on the
    context).  Only a local session may go without one: it gets a fresh
    scratch folder, as tests do.  A cluster session without one is an error,
    because every executor must reach the folder.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on storage every executor can reach"
            )
        import tempfile

        found = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def saved_once(df: DataFrame) -> DataFrame:
    """:func:`saved`, for costly results such as model fits: writing a checkpoint
    computes them a second time unless they are held while it is written."""
    held = df.persist()
    out = saved(held)
    held.unpersist()
    return out


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables when no target is given."""
    root = spark.conf.get("spark.backcast.output.dir", None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "backcast-output")


def output_path(spark: SparkSession, name: str) -> str:
    """Default location of the table ``name``."""
    return os.path.join(output_root(spark), name)


def folder_tag(folder: str) -> str:
    """Short stable tag of an input folder, so tables derived from different
    inputs never share a default location."""
    import hashlib

    place = folder.rstrip("/") if "://" in folder else os.path.abspath(folder)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def files_version(table: DataFrame) -> tuple:
    """What changes when a file behind ``table`` is added, replaced or removed.

    Reads no column of the files, only how many rows each one has.
    """
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    mark = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
    return tuple(files.agg(F.count(F.lit(1)), mark).first())


def once_per_input(
    job: str, folder: str, table: DataFrame, run: Callable[[], dict[str, DataFrame]]
) -> dict[str, DataFrame]:
    """The tables that ``run`` makes of ``table``, read from ``folder``.

    A session makes them once and then gives the same tables to every caller,
    until the files behind ``table`` change.
    """
    place = (table.sparkSession.sparkContext.applicationId, job, folder_tag(folder))
    version = files_version(table)
    if place not in _runs or _runs[place][0] != version:
        _runs[place] = (version, run())
    return _runs[place][1]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Python stages (the model fits) import ``backcast`` on the executors.  When
    the package is not installed there, a zip of it is added to the session
    with ``addPyFile`` once per SparkContext, as ``--py-files`` would.
    """
    import tempfile
    import zipfile

    import backcast

    sc = spark.sparkContext
    if getattr(sc, "_backcast_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(backcast.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="backcast-"), "backcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(out)
    sc._backcast_shipped = True
