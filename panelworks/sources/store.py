"""Published tables: write once per attempt, then commit by a marker.

A job writes each output table into a new attempt folder under
``<root>/<table>/`` and, once Spark's write has committed, adds a small
numbered marker naming that folder.  A marker is written under another name
and then renamed, so it is there in full or not at all.  Readers follow the
marker with the highest number.  A
stopped job therefore never leaves a half-written table visible, a
restarted job can tell which tables are complete, and nothing is ever
deleted or overwritten in place: replacing a table publishes a new attempt.

Paths go through Hadoop's FileSystem API, so the same code runs against a
local folder, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED-"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a progress note)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _last_marker(spark: SparkSession, root: str, name: str) -> str | None:
    fs, folder = _fs_path(spark, table_dir(root, name))
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((n for n in names if n.startswith(MARKER)), default=None)


def committed(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    """Folder of the committed attempt of table ``name`` and the note stored with it, or None."""
    marker = _last_marker(spark, root, name)
    if marker is None:
        return None
    attempt, _, note = read_text(spark, f"{table_dir(root, name)}/{marker}").partition("\n")
    if not attempt:
        raise ValueError(f"the marker {marker} of table {name} is empty")
    return f"{table_dir(root, name)}/{attempt}", note


def committed_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the committed attempt of table ``name``, or None if none is committed."""
    found = committed(spark, root, name)
    return found and found[0]


def write_attempt(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` into a new attempt folder of table ``name`` without committing it."""
    path = f"{table_dir(root, name)}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def commit(spark: SparkSession, root: str, name: str, path: str, note: str = "") -> None:
    """Make the attempt folder ``path`` the committed version of table ``name``, together with ``note``."""
    last = _last_marker(spark, root, name)
    number = int(last.removeprefix(MARKER)) + 1 if last else 1
    fs, marker = _fs_path(spark, f"{table_dir(root, name)}/{MARKER}{number:09d}")
    _, draft = _fs_path(spark, f"{table_dir(root, name)}/_draft-{uuid.uuid4().hex[:12]}")
    write_text(spark, draft.toString(), path.rstrip("/").rsplit("/", 1)[-1] + "\n" + note)
    if fs.exists(marker) or not fs.rename(draft, marker):
        raise RuntimeError(f"table {name} was committed by another run at the same time")


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", note: str = "", **options) -> str:
    """Write ``df`` as a new attempt of table ``name`` and commit it; returns the attempt folder."""
    path = write_attempt(df, root, name, fmt, **options)
    commit(df.sparkSession, root, name, path, note)
    return path


def read_committed(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """The committed attempt of table ``name``."""
    path = committed_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no committed attempt under {root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
