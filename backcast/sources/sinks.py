"""Writers of result tables.

``write_table`` replaces a whole table; ``write_by_key`` keeps one folder per
key and replaces only the folders of the keys being written (dynamic
partition overwrite).  Both always leave a readable table with the declared
schema, even when there are no rows, so no stale result survives a rerun.
"""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backcast.session import ship_package


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, schema: StructType, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with the rows of ``df`` (columns cast to
    ``schema``).  An empty input still writes a table with that schema."""
    _conform(df, schema).write.mode("overwrite").format(fmt).save(path)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with its declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the name of a folder that is mounted on the machines, None
    if it is on other storage."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_folders(data: DataFrame, folder: str, key: str) -> DataFrame:
    """Write the rows of each key to one file in the key's folder and return the
    rows that are left: those of keys that can't be a folder's name as they are,
    and of folders with files of another writer."""
    name = "rows.parquet"

    def write(value: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        text = value[0].as_py()
        if not isinstance(text, str) or not re.fullmatch(r"[A-Za-z0-9_. -]+", text):
            return rows
        place = os.path.join(folder, f"{key}={text}")
        os.makedirs(place, exist_ok=True)
        if any(f != name and not f.startswith(".") for f in os.listdir(place)):
            return rows
        # Readers skip hidden files, so they see the earlier rows or all of the new ones.
        hidden = os.path.join(place, f".{uuid.uuid4().hex}")
        pq.write_table(rows.drop_columns([key]), hidden)
        os.replace(hidden, os.path.join(place, name))
        return rows.slice(0, 0)

    return data.groupBy(key).applyInArrow(write, data.schema)


def write_by_key(
    df: DataFrame, path: str, key: str, schema: StructType, fmt: str = "parquet"
) -> None:
    """Write one folder per value of ``key`` under ``path``, replacing only
    the folders of the keys present in ``df``.

    Rows are clustered by key first, so each folder is written by one task
    and a task keeps one file open at a time.  On a mounted disk, Spark's own
    writer starts several processes for each file to set permissions, which takes
    far longer than the rows.  There the tasks write Parquet files themselves, and
    Spark's writer gets only the rows they leave.  If such a run stops halfway,
    each folder has either its earlier rows or its new ones.
    """
    data = _conform(df, schema).repartition(key)
    folder = _mounted_folder(df.sparkSession, path) if fmt == "parquet" else None
    if folder:
        ship_package(df.sparkSession)
        data = _write_folders(data, folder, key)
    (
        data.sortWithinPartitions(key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .format(fmt)
        .save(path)
    )


def read_by_key(
    spark: SparkSession, path: str, key: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read all key folders written by :func:`write_by_key`.

    Keys are taken from the folders' names in the rows.  Spark's discovery of
    partitions takes time that grows with the square of their number.
    """
    stored = StructType([f for f in schema.fields if f.name != key])
    rows = spark.read.schema(stored).option("recursiveFileLookup", True).format(fmt).load(path)
    name = F.regexp_extract("_metadata.file_path", f"/{key}=([^/]*)/[^/]*$", 1)
    for _ in range(2):  # special characters are escaped in the name, and the name in the path
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    value = F.when(name != "__HIVE_DEFAULT_PARTITION__", name).cast(schema[key].dataType)
    return rows.withColumn(key, value).select(*schema.fieldNames())
