"""Versioned Parquet tables with all-or-nothing commits.

Parquet has no transactions, and a job that overwrites the folder it reads loses
the data. So every write goes to a fresh folder, and a run makes its writes
visible at once by adding a manifest that names the current folder of each table.
Readers only follow manifests, so a run that stops half-way leaves the previous
state readable; the folders it wrote are simply never named.

File operations go through Hadoop's FileSystem API, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFESTS = "_manifests"

#: Version folders that this process has written; it removes no others.
_written_here: set[str] = set()


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name, then rename it into place."""
    jvm, fs, p = _hadoop(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # Local file systems would replace an existing file.
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise StoreChanged(f"could not publish {path}: another run committed first")


def _read_text(spark: SparkSession, path: str) -> str:
    jvm, fs, p = _hadoop(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def _list(spark: SparkSession, path: str) -> list[str]:
    jvm, fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


class StoreChanged(RuntimeError):
    """Another run committed after this one had read the store; nothing was made current."""


@dataclass
class Manifest:
    seq: int
    tables: dict = field(default_factory=dict)
    meta: dict = field(default_factory=dict)
    replaced: dict = field(default_factory=dict)    # folders of earlier states that were rewritten: their successors


def as_list(paths) -> list[str]:
    """A table's folders: manifests name one folder, or a list of parts."""
    return paths if isinstance(paths, list) else [paths]


def successors(tables: dict, replaced: dict) -> dict:
    """The tables with replaced folders exchanged for those that took their place."""
    def now(paths):
        if isinstance(paths, list):
            return [p for p in (replaced.get(p, p) for p in paths) if p]
        return replaced.get(paths, paths)
    return {name: now(paths) for name, paths in tables.items()} if replaced else dict(tables)


def folder_of_version(root: str, path: str) -> str:
    """The folder that one write made, for a path to it or to a part below it."""
    return "/".join([root, *path.removeprefix(f"{root}/").split("/")[:2]])


class TableStore:
    """A set of tables under one root whose state advances by committed manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -----------------------------------------------------------------
    def manifest(self) -> Manifest:
        names = [n for n in _list(self.spark, f"{self.root}/{MANIFESTS}") if n.endswith(".json")]
        if not names:
            return Manifest(seq=0)
        return self._manifest(names[-1])

    def _manifest(self, name: str) -> Manifest:
        doc = json.loads(_read_text(self.spark, f"{self.root}/{MANIFESTS}/{name}"))
        return Manifest(doc["seq"], doc["tables"], doc.get("meta", {}), doc.get("replaced", {}))

    def history(self) -> list[Manifest]:
        """All committed states, oldest first, with the folders that hold their rows today."""
        out = [self._manifest(n) for n in _list(self.spark, f"{self.root}/{MANIFESTS}") if n.endswith(".json")]
        for m in out:
            m.tables = successors(m.tables, out[-1].replaced)
        return out

    def find(self, key: str, value) -> Manifest:
        """The last manifest whose `meta` has this value; fails if there is none."""
        for m in reversed(self.history()):
            if m.meta.get(key) == value:
                return m
        raise ValueError(f"no committed load has the {key} {value}")

    def folders(self, path: str) -> dict[str, str]:
        """The folders of a table version written with one partition column, by its value."""
        return {name.partition("=")[2]: f"{path}/{name}" for name in _list(self.spark, path) if "=" in name}

    def has(self, name: str) -> bool:
        return name in self.manifest().tables

    def read(self, name: str, schema: T.StructType, manifest: Manifest | None = None) -> DataFrame:
        """The committed version of a table, or an empty one of the given schema."""
        m = manifest or self.manifest()
        path = m.tables.get(name)
        if not path:
            # The limit tells Spark that there are no rows, so that it plans no joins with them.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*as_list(path))

    def unfinished(self) -> dict[str, list[str]]:
        """Folders that runs wrote after the last commit without committing, per table.

        Their names begin with the time, so the current manifest tells which are later.
        """
        last = {}
        for table, paths in self.manifest().tables.items():
            for path in as_list(paths):
                version = path.removeprefix(f"{self.root}/{table}/").partition("/")[0]
                last[table] = max(version, last.get(table, ""))
        out = {}
        for table in _list(self.spark, self.root):
            if table.startswith("_"):
                continue
            stray = [f"{self.root}/{table}/{v}" for v in _list(self.spark, f"{self.root}/{table}")
                     if not v.startswith((".", "_")) and v > last.get(table, "")]
            if stray:
                out[table] = stray
        return out

    def unnamed(self) -> list[str]:
        """Version folders that no committed state names: left by runs that failed, or still being written."""
        named = {folder_of_version(self.root, p) for m in self.history() for t in m.tables.values() for p in as_list(t)}
        found = [f"{self.root}/{table}/{v}" for table in _list(self.spark, self.root) if not table.startswith("_")
                 for v in _list(self.spark, f"{self.root}/{table}")]
        return [path for path in found if path not in named]

    # -- writing -----------------------------------------------------------------
    def write(self, name: str, df: DataFrame, partition_by: tuple = ()) -> str:
        """Write a new, not yet visible version of a table and return its folder."""
        path = f"{self.root}/{name}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        _written_here.add(path)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def appended(self, name: str, path: str, manifest: Manifest | None = None) -> list:
        """The parts of an append-only table after adding the part at `path`."""
        m = manifest or self.manifest()
        return as_list(m.tables.get(name) or []) + [path]

    def remove(self, paths: list[str]) -> list[str]:
        """Remove folders that this process has written; returns the others, which it leaves alone."""
        kept = []
        for path in paths:
            if folder_of_version(self.root, path) in _written_here:
                _, fs, p = _hadoop(self.spark, path)
                fs.delete(p, True)
            else:
                kept.append(path)
        return kept

    def commit(self, tables: dict[str, str], meta: dict | None = None, base: Manifest | None = None,
               replaced: dict | None = None) -> Manifest:
        """Make the given table versions current, all at once.

        `replaced` maps folders to those that take their place in every committed state, or to None if no row is left.

        `base` is the manifest the run read; committing fails if another run
        committed after it, instead of silently dropping that run's changes.
        """
        current = self.manifest()
        if base is not None and current.seq != base.seq:
            raise StoreChanged("the store changed while this run was working; rerun it")
        new = replaced or {}
        moved = {old: new.get(path, path) for old, path in current.replaced.items()} | new
        m = Manifest(current.seq + 1, successors(current.tables, new) | tables, meta or {}, moved)
        doc = json.dumps({"seq": m.seq, "tables": m.tables, "meta": m.meta, "replaced": m.replaced}, sort_keys=True)
        _write_text(self.spark, f"{self.root}/{MANIFESTS}/{m.seq:09d}.json", doc)
        return m
