"""Versioned Parquet tables with atomic replacement.

A stored table is a folder of immutable copies plus a commit log::

    <root>/<table>/data/folder=v<version>-<id>/part-*.parquet   one folder per write
    <root>/<table>/commits/part-*.parquet                       one row per committed version

A write puts the new rows into a folder of its own and only then appends one
commit row that names the folder.  Readers take the newest committed version,
so they see either the previous complete contents or the new complete
contents, never an empty or half-written table.  A run that stops between the
two steps leaves a folder that no reader looks at.  Replaced copies stay for
readers still using them until :meth:`TableStore.remove_superseded` is called.

The commit log is itself written by Spark (one small append per version),
so the store works on any file system Spark writes to.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Of stored tables.  They take about a fifth less room than by default.
COMPRESSION = "zstd"

COMMIT_SCHEMA = (
    "version INT, committed_at TIMESTAMP_NTZ, row_count BIGINT, schema_json STRING, folder STRING"
)


def shared_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (the cluster's shared
    storage) or, where that is unset, from the checkpoint folder given to the
    Spark context; it is an error to run a storing job with neither.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: storing jobs need a shared folder for their tables"
        )
    return f"{base.rstrip('/')}/strata/{name}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written table.

    Later steps read the files instead of recomputing the plan, on whichever
    executor they run, so the lineage ends here and rows keep the values
    (such as partition numbers) that they were written with.
    """
    path = shared_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Staged(NamedTuple):
    """A written copy of a table that no reader sees before it is committed."""

    version: int
    row_count: int
    schema_json: str
    folder: str


class TableStore:
    """Atomically replaced tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders written through this object, by table: the only ones it may remove.
        self._written: dict[str, set[str]] = defaultdict(set)

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _locate(self, path: str) -> tuple:
        """The Hadoop file system that holds ``path``, and the path as it knows it."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _path_exists(self, path: str) -> bool:
        fs, hpath = self._locate(path)
        return bool(fs.exists(hpath))

    def commits(self, name: str) -> DataFrame | None:
        """One row per committed version of ``name`` (None when never written)."""
        path = f"{self._table(name)}/commits"
        if not self._path_exists(path):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def last_commit(self, name: str) -> Row | None:
        """The newest commit row of ``name`` (or None when never written)."""
        commits = self.commits(name)
        if commits is None:
            return None
        rows = commits.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0] if rows else None

    def exists(self, name: str) -> bool:
        return self.last_commit(name) is not None

    def version(self, name: str) -> int | None:
        c = self.last_commit(name)
        return None if c is None else c["version"]

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        commit = self.last_commit(name)
        if commit is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        schema = StructType.fromJson(json.loads(commit["schema_json"]))
        return self.spark.read.schema(schema).parquet(
            f"{self._table(name)}/data/folder={commit['folder']}"
        )

    def current_rows_sql(self, name: str) -> str:
        """A query for the rows of the version of ``name`` that is newest when it runs.

        The folder is looked up in the commit log as a partition, so only the
        files of that version are read.  The table must have been committed.
        """
        table = self._table(name)
        columns = ", ".join(
            f"CAST(`{column}` AS {kind}) AS `{column}`" for column, kind in self.read(name).dtypes
        )
        return (
            f"SELECT {columns} FROM parquet.`{table}/data` "
            f"WHERE folder = (SELECT max_by(folder, version) FROM parquet.`{table}/commits`)"
        )

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
    ) -> Staged:
        """Write ``df`` as the next, not yet committed, version of ``name``.

        The row count is observed during the write, not computed by a second
        pass.
        """
        current = self.version(name)
        version = 1 if current is None else current + 1
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"rows_{name}_{folder}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written[name].add(folder)
        writer.parquet(f"{self._table(name)}/data/folder={folder}", compression=COMPRESSION)
        return Staged(version, int(obs.get["rows"]), df.schema.json(), folder)

    def commit(self, name: str, staged: Staged) -> None:
        """Make a staged version the current one (a single-row append)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(" ")
        row = {
            "version": F.lit(staged.version),
            "committed_at": F.lit(now).cast("timestamp_ntz"),
            "row_count": F.lit(staged.row_count).cast("bigint"),
            "schema_json": F.lit(staged.schema_json),
            "folder": F.lit(staged.folder),
        }
        commit = self.spark.range(1).select(*[value.alias(column) for column, value in row.items()])
        commit.coalesce(1).write.mode("append").parquet(f"{self._table(name)}/commits")

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
    ) -> tuple[int, int]:
        """Write ``df`` as the next version of ``name`` and commit it.

        Returns ``(version, rows written)``.
        """
        staged = self.stage(name, df, partition_by)
        self.commit(name, staged)
        return staged.version, staged.row_count

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the log ``name``, a table that only ever grows."""
        df.write.mode("append").parquet(f"{self._table(name)}/rows")

    def appended(self, name: str, schema: str) -> DataFrame:
        """All rows of the log ``name`` (none when nothing was ever added)."""
        path = f"{self._table(name)}/rows"
        if not self._path_exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def remove_superseded(self, name: str) -> tuple[int, int]:
        """Delete the copies of ``name`` that this object wrote and that are not current.

        Returns ``(copies still stored, bytes freed)``.  Copies written by
        other runs are counted but left alone: more than one copy left means
        that such copies remain.  Call it when no reader uses a replaced copy
        and no staged copy waits for its commit.
        """
        commit = self.last_commit(name)
        current = commit["folder"] if commit else None
        data = f"{self._table(name)}/data"
        freed = 0
        for folder in sorted(self._written[name] - {current}):
            fs, path = self._locate(f"{data}/folder={folder}")
            if fs.exists(path):
                freed += fs.getContentSummary(path).getLength()
                fs.delete(path, True)
            self._written[name].discard(folder)
        fs, path = self._locate(data)
        copies = len(fs.listStatus(path)) if fs.exists(path) else 0
        return copies, freed
