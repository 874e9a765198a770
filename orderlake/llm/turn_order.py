"""Number the turns of conversations, however long one of them is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize, ship_package


def number_turns(conversations: DataFrame) -> DataFrame:
    """Add ``position``, from 0 on, to the turns of every conversation.

    Returns (conv_id, role, text, position). Turns are ordered by ``turn``, NULL first;
    turns that share a number by role, then text. A NULL role or text becomes empty, and
    equal rows are turns of their own. Rows without ``conv_id`` belong to no conversation
    and are left out, as are further columns.

    The rows are sorted over ranges of (conversation, turn), so a long conversation covers
    several tasks. Each task numbers its own rows; how many turns of its first conversation
    lie in earlier ranges follows from one summary row per range.
    """
    ship_package()
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ranges = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.spark_partition_id().alias("_range")
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
            rows = np.arange(len(ids))
            starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
            position = rows - np.repeat(starts, np.diff(np.append(starts, len(ids))))
            if ids[0] == current:
                position[: starts[1] if len(starts) > 1 else len(ids)] += seen
            current, seen = ids[-1], int(position[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(position, pa.int64())], [*batch.schema.names, "position"])

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    numbered = materialize(
        ranges.mapInArrow(number, f"conv_id {id_type}, role string, text string, _range int, position long"), "numbered-turns"
    )
    summaries = numbered.groupBy("_range").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "position")).alias("last")
    ).orderBy("_range").collect()
    continued, carried = [], (None, 0)
    for row in summaries:
        earlier = carried[1] if row["first"] == carried[0] else 0
        if earlier:
            continued.append((row["_range"], row["first"], earlier))
        one_conversation = row["first"] == row["last"]["conv_id"]
        carried = (row["last"]["conv_id"], row["last"]["position"] + 1 + (earlier if one_conversation else 0))
    before = numbered.sparkSession.createDataFrame(continued, f"_range int, conv_id {id_type}, _earlier long")
    return numbered.join(F.broadcast(before), ["_range", "conv_id"], "left").select(
        "conv_id", "role", "text", (F.col("position") + F.coalesce("_earlier", F.lit(0))).alias("position")
    )
