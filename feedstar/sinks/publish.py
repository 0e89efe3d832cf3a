"""Versioned table folders with atomic publishing, on any Hadoop file system.

A table is a folder of versions ``<root>/<table>/v=<NNNNNNNNNN>-<attempt>``.
A version is written whole by one Spark job into a fresh folder; the job
commit writes ``_SUCCESS`` last, and readers only ever see a completed
version, normally the one a commit file names.  Publishing a table is
therefore all-or-nothing, a failed or rejected load leaves the previous
version in place, and no write ever overwrites a folder that exists.
"""

from __future__ import annotations

import json

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file by creating a hidden sibling and renaming it."""
    p, fs = _path(spark, path)
    tmp, _ = _path(spark, f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class TableStore:
    """Gold tables under one root folder, each kept as published versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Rows written by the last publish of each table, counted during the write.
        self.rows: dict[str, int] = {}

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        """Published (completed) versions of a table, oldest first."""
        return sorted({int(name[2:].split("-")[0]) for name in self._completed(table)})

    def _completed(self, table: str) -> list[str]:
        return [name for name in list_names(self.spark, self.table_dir(table))
                if name.startswith("v=") and exists(self.spark, f"{self.table_dir(table)}/{name}/_SUCCESS")]

    def current_path(self, table: str) -> str | None:
        names = sorted(self._completed(table))
        return f"{self.table_dir(table)}/{names[-1]}" if names else None

    def read(self, table: str) -> DataFrame | None:
        path = self.current_path(table)
        return self.spark.read.parquet(path) if path else None

    def publish(self, table: str, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as a new version in a fresh folder and return that folder.

        ``version`` defaults to one above the newest completed version.
        """
        if version is None:
            v = self.versions(table)
            version = (v[-1] + 1) if v else 1
        path = f"{self.table_dir(table)}/v={version:010d}-{uuid.uuid4().hex[:8]}"
        seen = Observation(f"publish-{uuid.uuid4().hex[:12]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.rows[table] = int(seen.get["rows"])
        return path

    def write_json(self, name: str, obj) -> None:
        write_text_atomic(self.spark, f"{self.root}/{name}", json.dumps(obj, sort_keys=True))

    def read_json(self, name: str):
        path = f"{self.root}/{name}"
        return json.loads(read_text(self.spark, path)) if exists(self.spark, path) else None

    def last_commit(self) -> dict | None:
        """The newest commit file under ``_commits`` (numbered, written once each)."""
        names = [n for n in list_names(self.spark, f"{self.root}/_commits") if n.endswith(".json")]
        return self.read_json(f"_commits/{names[-1]}") if names else None

    def commit(self, state: dict) -> None:
        """Write commit number ``state['seq']``; it fails if that number was taken."""
        self.write_json(f"_commits/{state['seq']:010d}.json", state)
