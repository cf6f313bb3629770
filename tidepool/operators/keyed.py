"""Keyed upserts into plain Parquet tables.

A merge writes only its own rows, as a new version folder next to the earlier ones, and
nothing stored is ever changed or deleted.  Readers pick the winning row per key from the
live versions.  Every ``fold_after`` versions a merge also writes the whole table as one
version, from which readers start, so reading stays cheap; versions before it may be
deleted by whoever runs the table, once no reader uses them.

A version counts from the moment its marker file stands, which also holds the schema.  A
merge that was killed leaves a folder without a marker, which nobody reads.  Merging the
same rows twice gives the same table, so replays and restarted runs are harmless.  A table
has one writer at a time.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool import fs

PART = "_part"
VERSION = "_version"
MARKER = "_committed.json"
ROWS_PER_TASK = 1 << 19  # that a task sorts, about, however large a table grows


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dealt(df: DataFrame, keys: list[str], rows: int | None) -> DataFrame:
    """``df`` dealt by key before it is sorted, so that no task sorts all it has read.

    Many ``rows`` go to more tasks than the session's usual number, so that the memory of one does not grow with them."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = math.ceil((rows or 0) / ROWS_PER_TASK)
    return df.repartition(needed, *keys) if needed > usual else df.repartition(*keys)


class KeyedTable:
    """A table below ``path`` with one row per key, the first by ``order``.

    Without ``order`` a key may have many rows, and a merge replaces all rows of the keys
    it holds.  ``deleted`` names a boolean column that marks deletes; they are kept, so
    that a late change with a lower order cannot bring a record back, but readers skip them.
    ``part`` gives an integer that all rows of a key share, such as the day of an event
    time; readers can then open only some parts."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[Column] | None,
                 deleted: str | None = None, part: Column | None = None, fold_after: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = order
        self.deleted = deleted
        self.part = part
        self.fold_after = fold_after

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version}"

    def _versions(self) -> list[int]:
        """Numbers of all version folders, newest first, finished or not."""
        names = [n for n in fs.subfolders(self.spark, self.path) if n.startswith(f"{VERSION}=")]
        return sorted((int(n.split("=")[1]) for n in names), reverse=True)

    def _live(self) -> tuple[list[int], StructType | None]:
        """Finished versions from the last whole one on, newest first, and the newest schema."""
        live, schema = [], None
        for version in self._versions():
            marker = f"{self._folder(version)}/{MARKER}"
            if fs.exists(self.spark, marker):
                about = json.loads(fs.read_text(self.spark, marker))
                schema = schema or StructType.fromJson(about["schema"])
                live.append(version)
                if about["whole"]:
                    break
        return live, schema

    def _write(self, rows: DataFrame, schema: StructType | None, whole: bool) -> tuple[int, StructType]:
        version = max(self._versions(), default=0) + 1
        folder = self._folder(version)
        if self.part is None:
            rows.write.parquet(folder)
        else:  # one file per part, or a few where a part is large
            rows.hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(folder)
        fields = [*(schema or []), *[f for f in rows.schema if f.name not in (schema.names if schema else ())]]
        schema = StructType(fields)
        about = json.dumps({"whole": whole, "schema": schema.jsonValue()})
        fs.write_text(self.spark, f"{folder}/{MARKER}.new", about)
        fs.rename(self.spark, f"{folder}/{MARKER}.new", f"{folder}/{MARKER}")
        return version, schema

    def _stored(self, versions: list[int], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*map(self._folder, versions))

    def _winners(self, parts: list[int] | None = None) -> DataFrame:
        live, schema = self._live()
        if not live:
            raise ValueError(f"nothing has been merged into {self.path}")
        rows = self._stored(live, schema)
        if parts is not None:
            rows = rows.where(F.col(PART).isin(parts))
        if len(live) > 1 and self.order:
            rows = first_per_key(dealt(rows, self.keys, rows.count()), self.keys, self.order)
        elif len(live) > 1 and VERSION in rows.columns:
            newest = F.max(VERSION).over(Window.partitionBy(*self.keys))
            rows = rows.withColumn("_newest", newest).where(F.col(VERSION) == F.col("_newest"))
        return rows.select(*schema.names)

    def exists(self) -> bool:
        return bool(self._live()[0])

    def merge(self, updates: DataFrame, rows: int | None = None) -> DataFrame:
        """Merge rows with the table's columns; returns them as stored, one per key.  ``rows`` is about how
        many there are, which lets large merges use more tasks."""
        if self.part is not None:
            updates = updates.withColumn(PART, self.part.cast("int"))
        if self.order:
            updates = first_per_key(dealt(updates, self.keys, rows), self.keys, self.order)
        live, schema = self._live()
        version, schema = self._write(updates, schema, whole=not live)
        if len(live) + 1 >= self.fold_after:
            self._write(self._winners(), schema, whole=True)
        return self._stored([version], schema)

    def erase(self, gone: DataFrame) -> list[str]:
        """Write the table anew without the rows that match a row of ``gone`` on all its columns.

        Returns the folders of all earlier versions, which still hold them and may be deleted; none
        where no live version has such rows."""
        live, schema = self._live()
        if not live or self._stored(live, schema).join(gone, gone.columns, "left_semi").isEmpty():
            return []
        earlier = self._versions()
        self._write(self._winners().join(gone, gone.columns, "left_anti").select(*schema.names), schema, whole=True)
        return [self._folder(v) for v in earlier]

    def read(self, include_deleted: bool = False, parts: list[int] | None = None) -> DataFrame:
        rows = self._winners(parts).drop(PART)
        if self.deleted and not include_deleted:
            rows = rows.where(~F.col(self.deleted)).drop(self.deleted)
        return rows


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
