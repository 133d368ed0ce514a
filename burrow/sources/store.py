"""Versioned Parquet tables published together by one small commit record.

Plain Parquet has no transactions and overwriting a path that is being read destroys the
input.  So every write goes to a new version folder, ``<root>/<table>/v=<n>``, and becomes
visible only when a commit record naming it is written to ``<root>/_commits``.  One commit
can publish several tables at once (the cleaned table and its load log; the three summary
tables), so readers never see half a run.  Writes go through Spark's output committer and
survive lost executors; the commit record is a one-row JSON dataset written last.

A table can be seeded from an existing dataset path without copying it.  One writer per
store is assumed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/_commits"
        self._log: list[dict] | None = None  # one writer: the log is cached after each commit

    # -- reading ------------------------------------------------------------------------
    def _commit_log(self) -> list[dict]:
        if self._log is None:
            self._log = self._read_log()
        return self._log

    def _read_log(self) -> list[dict]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._commits)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return []  # no commit written yet; any other failure to read must not pass for that
        rows = self.spark.read.schema("seq long, tables string").json(self._commits).collect()
        return sorted(({"seq": r["seq"], "tables": json.loads(r["tables"])} for r in rows),
                      key=lambda r: r["seq"])

    def current(self) -> dict[str, str]:
        """Table name to the path of its latest published version."""
        state: dict[str, str] = {}
        for c in self._commit_log():
            state.update(c["tables"])
        return state

    def path(self, name: str) -> str | None:
        return self.current().get(name)

    def published_with(self, name: str) -> set[str]:
        """The tables that the latest commit of ``name`` published; empty if there is none."""
        return next((set(c["tables"]) for c in reversed(self._commit_log()) if name in c["tables"]), set())

    def read(self, name: str, schema=None) -> DataFrame | None:
        p = self.path(name)
        if p is None:
            return None
        if schema is None:
            return self.spark.read.parquet(p)
        # a partition column that the schema doesn't name stays out
        return self.spark.read.schema(schema).parquet(p).select(*schema.fieldNames())

    # -- writing ------------------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, seq: int | None = None) -> str:
        """Write ``df`` as a new, unpublished version of ``name``; returns its path."""
        seq = self._next_seq() if seq is None else seq
        path = f"{self.root}/{name}/v={seq:08d}"
        df.write.mode("overwrite").parquet(path)
        return path

    def commit(self, versions: dict[str, str]) -> int:
        """Publish staged versions together with one commit record."""
        seq = self._next_seq()
        rec = self.spark.createDataFrame([(seq, json.dumps(versions))], "seq long, tables string")
        rec.coalesce(1).write.mode("overwrite").json(f"{self._commits}/c={seq:08d}")
        self._log = self._commit_log() + [{"seq": seq, "tables": dict(versions)}]
        return seq

    def publish(self, tables: dict[str, DataFrame], written: dict[str, str] | None = None) -> dict[str, str]:
        """Stage every table, then commit them all at once, with those already ``written``."""
        seq = self._next_seq()
        staged = {n: self.stage(n, df, seq) for n, df in tables.items()} | (written or {})
        self.commit(staged)
        return staged

    def seed(self, name: str, existing_path: str) -> None:
        """Register an existing dataset as the first version of ``name`` (no copy)."""
        self.commit({name: existing_path})

    def _next_seq(self) -> int:
        log = self._commit_log()
        return (log[-1]["seq"] + 1) if log else 1
