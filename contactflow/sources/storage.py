"""Folder operations through Hadoop's FileSystem API, and run folders.

Everything here works on any Hadoop-supported store (local disk, HDFS,
object stores) because it goes through the JVM's FileSystem, never Python's
os module.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    return bool(_fs(spark, path).exists(_path(spark, path)))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; fails if it exists already."""
    out = _fs(spark, path).create(_path(spark, path), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    if not exists(spark, path):
        return None
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step: readers find its old text or the new one, never none."""
    fresh = f"{path}-{run_token()}"
    write_marker(spark, fresh, text)
    fs, hadoop = _fs(spark, path), _jvm(spark).org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(fs.makeQualified(_path(spark, fresh)), fs.makeQualified(_path(spark, path)), options)


def run_token() -> str:
    """A sortable, unique token for one run: UTC time stamp plus a random suffix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is the SparkContext's checkpoint folder when one is set, else the
    'spark.checkpoint.dir' setting. Only a session in local mode, whose one
    process is driver and executor, falls back to a new temporary folder; on a
    cluster the executors would not share it, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current).rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        configured = tempfile.mkdtemp(prefix="contactflow-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return str(sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/contactflow/{purpose}-{run_token()}"
