"""SQL over lake tables with bound parameters, and limited previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL; values are bound as parameters (``:name``), never
    pasted into the text."""
    return spark.sql(text, args=args or {})


def preview(spark: SparkSession, table: str, limit: int = 500) -> DataFrame:
    """At most ``limit`` rows of a table, all columns, in no defined order.
    The table name and the limit are bound values."""
    if not table:
        raise ValueError("a table name is required")
    if limit < 0:
        raise ValueError("limit must not be negative")
    return spark.sql("SELECT * FROM IDENTIFIER(:table) LIMIT :n", args={"table": table, "n": int(limit)})
