"""Lake addressing and the catalog.

A table is named by ``(dataset, table, groups)``.  ``groups`` is an ordered
list of name segments that prefixes the dataset.  When no groups are given the
lake's default space is used, and without a default space the user's own
space ``["users", <user>]``.  Groups given while a default space is set
replace the space; given without one they extend the user's space.

Spark's session catalog takes single-part database names, so the database is
the groups and the dataset joined by ``__``.  Every segment must match
``[a-z0-9]+(_[a-z0-9]+)*`` so that two different addresses can never map to
the same database.  Files live under ``<root>/tables/<database>/<table>/``.
Zone and free-form details are table properties, not part of the address.

``replace_table`` writes each version of a table under a name of its own, which holds
``__`` and so can never be an address, and then points the table's name to it.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import work_root

VERSION = "__"
SEGMENT = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")


def resolve_groups(groups: list[str] | None, user: str,
                   default_space: list[str] | None = None) -> list[str]:
    """Resolve the name prefix of a dataset (see the module docstring)."""
    given = list(groups or [])
    if default_space:
        return given if given else list(default_space)
    return ["users", user] + given


def check_segment(segment: str) -> str:
    if not isinstance(segment, str) or not SEGMENT.fullmatch(segment):
        raise ValueError(f"invalid name segment {segment!r}: use lower-case letters, "
                         "digits and single underscores")
    return segment


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Lake:
    """A lake rooted at one folder, with its databases in the session catalog.

    ``catalog_prefix`` keeps the databases of several lakes that share one
    session apart; it is prepended to every database name.
    """

    spark: SparkSession
    root: str
    user: str = "user"
    default_space: list[str] | None = None
    catalog_prefix: str | None = None
    _made: set = field(default_factory=set, repr=False)

    @classmethod
    def for_job(cls, spark: SparkSession, label: str = "job", **kw) -> "Lake":
        """A fresh lake for one job run, in the session's shared work folder."""
        root = work_root(spark, label)
        prefix = "l" + uuid.uuid4().hex[:10]
        return cls(spark, root, catalog_prefix=prefix, **kw)

    # -- addressing -------------------------------------------------------
    def groups(self, groups: list[str] | None = None) -> list[str]:
        return resolve_groups(groups, self.user, self.default_space)

    def database(self, dataset: str, groups: list[str] | None = None) -> str:
        parts = [check_segment(s) for s in self.groups(groups) + [dataset]]
        if self.catalog_prefix:
            parts = [self.catalog_prefix] + parts
        return "__".join(parts)

    def name(self, dataset: str, table: str, groups: list[str] | None = None) -> str:
        return f"{quote(self.database(dataset, groups))}.{quote(check_segment(table))}"

    def table_path(self, dataset: str, table: str, groups: list[str] | None = None) -> str:
        return f"{self.root}/tables/{self.database(dataset, groups)}/{check_segment(table)}"

    def path(self, *parts: str) -> str:
        """A folder below the lake root for non-table files (exports, models)."""
        return "/".join([self.root.rstrip("/")] + [p.strip("/") for p in parts])

    # -- catalog ----------------------------------------------------------
    def ensure_database(self, dataset: str, groups: list[str] | None = None) -> str:
        db = self.database(dataset, groups)
        if db not in self._made:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)} "
                           f"LOCATION '{self.root}/tables/{db}'")
            self._made.add(db)
        return db

    def exists(self, dataset: str, table: str, groups: list[str] | None = None) -> bool:
        return self.spark.catalog.tableExists(f"{quote(self.database(dataset, groups))}.{quote(table)}")

    def tables(self, dataset: str, groups: list[str] | None = None) -> list[str]:
        return self.tables_in(self.database(dataset, groups))

    def tables_in(self, db: str) -> list[str]:
        """Names of the tables of a database, without versions of their own."""
        if not self.spark.catalog.databaseExists(db):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(db) if not t.isTemporary and VERSION not in t.name)

    def stored_name(self, dataset: str, table: str, groups: list[str] | None = None) -> str:
        """The catalog table that holds the rows: the latest version where the name only points to one."""
        return self.stored_in(self.database(dataset, groups), check_segment(table))

    def stored_in(self, db: str, table: str) -> str:
        name = f"{quote(db)}.{quote(table)}"
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        version = next((r["value"] for r in rows if r["key"] == "version"), None)
        return f"{quote(db)}.{quote(version)}" if version else name

    def read(self, dataset: str, table: str, groups: list[str] | None = None) -> DataFrame:
        return self.spark.table(self.name(dataset, table, groups))

    def set_properties(self, dataset: str, table: str, zone: str | None = None,
                       details: dict | None = None, groups: list[str] | None = None) -> None:
        props = table_properties(zone, details)
        if props:
            name = self.name(dataset, table, groups)
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties_sql(props)})")

    def properties(self, dataset: str, table: str, groups: list[str] | None = None) -> dict:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(dataset, table, groups)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def write_table(self, df: DataFrame, dataset: str, table: str,
                    groups: list[str] | None = None, mode: str = "error",
                    partition_by: list[str] | None = None, zone: str | None = None,
                    details: dict | None = None) -> str:
        """Write ``df`` as a Parquet table of the lake and return its name.

        ``mode`` is ``error`` (refuse an existing table), ``overwrite``,
        ``append`` or ``ignore``; the database is created on first write.
        """
        self.ensure_database(dataset, groups)
        name = self.name(dataset, table, groups)
        writer = df.write.format("parquet").mode(mode).option(
            "path", self.table_path(dataset, table, groups))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
        self.set_properties(dataset, table, zone, details, groups)
        return name


    def write_version(self, df: DataFrame, dataset: str, table: str, groups: list[str] | None = None,
                      partition_by: list[str] | None = None) -> str:
        """Write a version of a table that no name points to yet; returns the version."""
        db = self.ensure_database(dataset, groups)
        version = f"{check_segment(table)}{VERSION}{uuid.uuid4().hex[:12]}"
        path = f"{self.table_path(dataset, table, groups)}/{version}"
        df.write.format("parquet").option("path", path).partitionBy(*partition_by or []).saveAsTable(
            f"{quote(db)}.{quote(version)}")
        return version

    def show_version(self, version: str, dataset: str, table: str, groups: list[str] | None = None,
                     properties: dict | None = None) -> str:
        """Point a table's name to a version, in one catalog step; other versions leave the catalog."""
        db, name = quote(self.database(dataset, groups)), self.name(dataset, table, groups)
        about = properties_sql({**(properties or {}), "version": version})
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({about}) AS SELECT * FROM {db}.{quote(version)}")
        for other in self.spark.catalog.listTables(db):
            if other.name.startswith(table + VERSION) and other.name != version:
                self.spark.sql(f"DROP TABLE {db}.{quote(other.name)}")
        return name

    def replace_table(self, df: DataFrame, dataset: str, table: str, groups: list[str] | None = None,
                      partition_by: list[str] | None = None, zone: str | None = None,
                      details: dict | None = None) -> str:
        """Write ``df`` in place of a table's rows and columns and return the table's name.

        Readers see the old version until the new one is complete, also when the run stops
        midway.  ``df`` may read the table itself.  The files of earlier versions stay; whoever
        runs the lake may delete them once no reader uses them.  A table that ``write_table``
        made cannot be replaced this way, because its name holds the rows itself."""
        if self.exists(dataset, table, groups) and "version" not in self.properties(dataset, table, groups):
            raise ValueError(f"{self.name(dataset, table, groups)} was not written by replace_table")
        version = self.write_version(df, dataset, table, groups, partition_by)
        return self.show_version(version, dataset, table, groups, table_properties(zone, details))


def table_properties(zone: str | None, details: dict | None) -> dict:
    found = {} if zone is None else {"zone": zone}
    return found | ({"details": json.dumps(details, sort_keys=True, default=str)} if details else {})


def properties_sql(properties: dict) -> str:
    return ", ".join(f"'{sql_text(k)}' = '{sql_text(v)}'" for k, v in properties.items())


def sql_text(v: str) -> str:
    return str(v).replace("\\", "\\\\").replace("'", "\\'")
