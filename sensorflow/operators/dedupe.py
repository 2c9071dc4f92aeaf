"""Replay removal for landed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame

RECORD_ID = ["msg_partition", "msg_offset"]


def drop_replays(df: DataFrame, ids: list[str] | None = None, copies_identical: bool = True) -> DataFrame:
    """One row per record id.

    A replayed record lands again equal in every column, so by default whole
    rows are deduplicated: a hash aggregate keyed by the row, combined map
    side, with no per-column buffers.  With ``copies_identical=False`` any
    one row per id is kept instead.
    """
    if copies_identical:
        return df.distinct()
    return df.dropDuplicates(ids or RECORD_ID)
