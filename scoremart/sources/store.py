"""Parquet-backed warehouse tables with append, replace and fail write modes.

A table is a folder of numbered segment folders, each written by one Spark
job. ``00000007-append`` adds rows to what came before; ``00000008-replace``
hides everything older. A segment only counts once Spark's committer has
written its ``_SUCCESS`` marker, so a failed or interrupted write leaves the
table as it was, and a replacement never overwrites the files it reads from:
the previous data stays in place until the new segment is complete.

A store can sit on top of a read-only base folder holding ``<table>.parquet``
files, such as a landed snapshot. The base counts as the first segment of a
table until a replace hides it; it is never written or removed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoremart import schemas
from scoremart.sources import fs

_SUCCESS = "_SUCCESS"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TargetNotEmpty(RuntimeError):
    """Raised by ``fail`` mode when the target already holds rows."""


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    base: str | None = None
    schemas: dict[str, T.StructType] = field(default_factory=lambda: dict(schemas.TABLES))
    written: dict[str, list[str]] = field(default_factory=dict)

    # -- layout -----------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _base_path(self, name: str) -> str | None:
        if self.base is None:
            return None
        path = f"{self.base.rstrip('/')}/{name}.parquet"
        return path if fs.exists(self.spark, path) else None

    def _segments(self, name: str) -> list[tuple[int, str, str]]:
        """(sequence, kind, path) of every committed segment, oldest first."""
        out = []
        table_dir = self._table_dir(name)
        for child in fs.list_children(self.spark, table_dir):
            seq, _, kind = child.partition("-")
            if not seq.isdigit() or kind not in ("append", "replace"):
                continue
            path = f"{table_dir}/{child}"
            if fs.exists(self.spark, f"{path}/{_SUCCESS}"):
                out.append((int(seq), kind, path))
        return sorted(out)

    def _next_sequence(self, name: str) -> int:
        seqs = [int(c.partition("-")[0]) for c in fs.list_children(self.spark, self._table_dir(name))
                if c.partition("-")[0].isdigit()]
        return max(seqs, default=0) + 1

    def paths(self, name: str) -> list[str]:
        """Folders whose union is the current content of ``name``."""
        segments = self._segments(name)
        last_replace = max((i for i, s in enumerate(segments) if s[1] == "replace"), default=None)
        if last_replace is not None:
            return [p for _, _, p in segments[last_replace:]]
        base = self._base_path(name)
        return ([base] if base else []) + [p for _, _, p in segments]

    # -- reads ------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.paths(name))

    def schema(self, name: str) -> T.StructType | None:
        return self.schemas.get(name)

    def read(self, name: str) -> DataFrame:
        """Current rows of ``name``; a missing table reads as an empty frame."""
        paths = self.paths(name)
        schema = self.schema(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist and has no declared schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # -- writes -----------------------------------------------------------
    def _write_segment(self, name: str, df: DataFrame, kind: str) -> str:
        schema = self.schema(name)
        if schema is not None:
            df = df.select(*[F.col(_quoted(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
        path = f"{self._table_dir(name)}/{self._next_sequence(name):08d}-{kind}"
        df.write.mode("errorifexists").parquet(path)
        self.written.setdefault(name, []).append(path)
        return path

    def append(self, name: str, df: DataFrame) -> str:
        return self._write_segment(name, df, "append")

    def replace(self, name: str, df: DataFrame) -> str:
        return self._write_segment(name, df, "replace")

    def write(self, name: str, df: DataFrame, mode: str = "fail") -> str:
        """Load ``df`` into ``name`` in ``append``, ``replace`` or ``fail`` mode.

        ``fail`` is the default and the meaning of any unknown mode: it raises
        when the target already holds a row and otherwise behaves as replace,
        so a missing or empty target is accepted.
        """
        if mode == "append":
            return self.append(name, df)
        if mode == "replace":
            return self.replace(name, df)
        if self.exists(name) and not self.read(name).isEmpty():
            raise TargetNotEmpty(f"table {name} already holds rows")
        return self.replace(name, df)

    def vacuum(self, name: str) -> list[str]:
        """Remove segments this store object wrote earlier in the run that a
        later replace hides. Segments of other runs and the base are kept."""
        segments = self._segments(name)
        last_replace = max((i for i, s in enumerate(segments) if s[1] == "replace"), default=None)
        own = set(self.written.get(name, []))
        removed = []
        if last_replace:
            for _, _, path in segments[:last_replace]:
                if path in own:
                    fs.delete(self.spark, path)
                    removed.append(path)
        return removed

    def segment_paths(self, name: str, kind: str | None = None) -> list[str]:
        """Committed segment folders of ``name``, oldest first, optionally of one kind."""
        return [p for _, k, p in self._segments(name) if kind is None or k == kind]

    def written_since(self, name: str, start: int = 0) -> list[str]:
        """Segments this store object wrote for ``name``, from index ``start``."""
        return self.written.get(name, [])[start:]

    def stage(self, df: DataFrame, column: str) -> str:
        """Write ``df`` in one folder per value of ``column`` below the store, for a run to read part by part."""
        path = f"{self._table_dir('_staged')}/{uuid.uuid4().hex}"
        df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(path)
        return path

    def read_paths(self, name: str, paths: list[str]) -> DataFrame:
        schema = self.schema(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


# Reference SQL (DuckDB): a new target loaded in any mode holds the input rows.
WRITE_MODES_SQL = "SELECT * FROM cpu_model_benchmarks"
