"""Sinks: versioned tables replaced atomically, text folders, quarantine tables.

A versioned table is a folder of complete versions ``v=00000001``, ``v=00000002``... A
version becomes visible only once Spark's commit protocol has written its ``_SUCCESS``
marker, so readers always see a whole old version or a whole new one, on any file system
(object stores included, where renames are not atomic). Old versions are kept for audit
and time travel; nothing here deletes data.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from coinflux.config import checkpoint_root

_VERSION = re.compile(r"^v=(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _complete_versions(spark: SparkSession, root: str) -> list[int]:
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(m.group(1)))
    return sorted(found)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version of a versioned table, or None."""
    versions = _complete_versions(spark, root)
    if not versions:
        return None
    return f"{root.rstrip('/')}/v={versions[-1]:08d}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path.

    The version folder is new, so a failed or concurrent attempt never touches the
    version readers currently see.
    """
    spark = df.sparkSession
    versions = _complete_versions(spark, root)
    fs, _, jvm = _fs(spark, root)
    n = (versions[-1] if versions else 0) + 1
    while fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/v={n:08d}")):
        n += 1  # a folder left by an unfinished attempt is skipped, not reused
    path = f"{root.rstrip('/')}/v={n:08d}"
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    path = current_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.format(fmt).load(path)


def write_lines(lines: DataFrame, path: str, column: str = "value") -> str:
    """Write one text line per row (the ``column`` string) as a new text folder version."""
    return write_version(lines.select(column), path, fmt="text")


def write_table(df: DataFrame, path: str) -> str:
    """Write a Parquet table as a new version."""
    return write_version(df, path, fmt="parquet")


def written(rows: DataFrame) -> DataFrame:
    """The rows, written once as Parquet to the cluster's shared folder and read back: later
    steps read only the columns they need, and a lost executor repeats nothing that came before."""
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the sub-folders of ``root`` (none when it does not exist)."""
    fs, hroot, _ = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    return sorted(f"{root.rstrip('/')}/{st.getPath().getName()}" for st in fs.listStatus(hroot)
                  if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")))
