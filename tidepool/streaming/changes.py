"""Apply the profile change feed continuously to a current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidepool.plans.profiles import STATE_COLUMNS, change_state_table, fold_changes
from tidepool.streaming.touchpoints import start_query


def start_apply_changes(stream: DataFrame, state_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Each micro-batch is folded per record and merged into the state table
    (update, insert, delete as tombstone).  A change never overwrites a
    state set by a change with a greater seq, and replaying a batch changes
    nothing."""
    state = change_state_table(stream.sparkSession, state_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge(fold_changes(batch))

    return start_query(stream.sparkSession, stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    return change_state_table(spark, state_path).read().select(*STATE_COLUMNS)
