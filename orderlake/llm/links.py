"""Shared steps of the joins that link similar rows: deal out large groups, count links, name classes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.graph import connected_components

LINK_COLUMNS = "id long, n_links long, hub long"


def deal_tiles(members: DataFrame, group: list[str], weight: Column, capacity: int) -> DataFrame:
    """Split large groups so that any two members of a group still meet in exactly one task.

    A group of weight w has ceil(w / capacity) tiles. Task (``tile_a``, ``tile_b``) compares
    the members of one tile with those of the other, or a tile within itself; ``tile`` is the
    member's own. A group of ordinary size is one tile and is sent once.
    """
    sizes = members.groupBy(*group).agg(F.ceil(F.sum(weight) / capacity).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    return (
        members.join(sizes, group).withColumn("tile", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("tile_a", F.least("tile", "_other")).withColumn("tile_b", F.greatest("tile", "_other"))
        .drop("_other", "tiles")
    )


class LinkCount:
    """Links found within one task: how many each member has, and which members hang together."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.n = copies, np.zeros(len(copies), np.int64)
        self.label = np.arange(len(copies))

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        """Count links between members i and j, each pair given once; a member stands for all its copies."""
        self.n += np.bincount(i, self.copies[j], len(self.n)).astype(np.int64)
        self.n += np.bincount(j, self.copies[i], len(self.n)).astype(np.int64)
        while len(i):
            a, b = self.label[i], self.label[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.label, np.maximum(a, b), np.minimum(a, b))
            while (nearer := self.label[self.label]).tobytes() != self.label.tobytes():
                self.label = nearer


def summarize_links(found: DataFrame) -> DataFrame:
    """Sum the tasks' counts and join their classes: (id, n_links, component), for members with links."""
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select("id", "hub"))
    return counts.join(components.withColumnRenamed("node", "id"), "id")
