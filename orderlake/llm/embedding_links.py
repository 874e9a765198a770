"""Link embeddings of high cosine similarity by a subspace pigeonhole join.

Vectors are rotated at random and split into blocks of few dimensions. If two unit
vectors lie within a squared distance, then in at least one block they lie within
that block's proportional share of it. Each block is joined by range on its leading
coordinate and its own distance, and the union of candidates is verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.links import LINK_COLUMNS, LinkCount, deal_tiles, summarize_links
from orderlake.session import materialize, ship_package

MIN_COSINE = 0.9
BLOCK_DIMENSIONS = 16
#: Vectors that one task compares with as many others, and how many rows of them at a time.
TILE_VECTORS = 65_536
STEP = 1024


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same for each number of dimensions."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions, dimensions)))[0]


def block_slices(dimensions: int) -> list[slice]:
    """Blocks of about ``BLOCK_DIMENSIONS`` neighbouring dimensions."""
    cuts = np.linspace(0, dimensions, max(1, dimensions // BLOCK_DIMENSIONS) + 1).round().astype(int)
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _unit(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``min_cosine`` (above 0).

    Returns one row per integer id: (``id_col``, n_links, component_id, kept). Vectors that are
    NULL, empty, zero or hold NULL or non-finite components link with nothing, nor do vectors of
    different length. Equal vectors are compared once and count with their number.
    Rows that share an id are one vector, the smallest; rows with a NULL id are left out.
    """
    ship_package()
    budget = 2 - 2 * min_cosine
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(F.col(vector_col).cast("array<double>")).alias("v"))
    usable = F.coalesce((F.size("v") > 0) & F.forall("v", finite) & F.exists("v", lambda x: x != 0), F.lit(False))
    stored = materialize(rows.select("id", F.when(usable, F.col("v")).alias("v")), "vectors")
    originals = stored.where("v IS NOT NULL").groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("v")], np.int32)
            values, starts = batch.column("v").flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            data, cells = [b""] * len(sizes), [None] * len(sizes)
            for d in np.unique(sizes):
                own = np.flatnonzero(sizes == d)
                x = values[starts[own][:, None] + np.arange(d)]
                lead = [(s.start, math.sqrt(budget * (s.stop - s.start) / d) + 1e-9) for s in block_slices(d)]
                turned = _unit(x) @ rotation(d)
                cell = np.stack([np.floor(turned[:, c] / width) for c, width in lead], axis=1).astype(np.int32)
                for k, i in enumerate(own):
                    data[i], cells[i] = x[k].tobytes(), cell[k]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array(sizes), pa.array(data, pa.binary()), pa.array(cells, pa.list_(pa.int32()))],
                ["id", "copies", "dimensions", "data", "cells"],
            )

    placed = originals.mapInArrow(place, "id long, copies long, dimensions int, data binary, cells array<int>")
    # A vector is at home in one cell of a block and visits the next, so neighbours meet once.
    visits = placed.select("id", "copies", "dimensions", "data", F.posexplode("cells").alias("block", "home")).withColumn("visitor", F.explode(F.array(F.lit(0), F.lit(1))))
    cells = visits.withColumn("cell", F.col("home") + F.col("visitor")).drop("home")
    group = ["dimensions", "block", "cell"]

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id"], ignore_index=True)
        d, block = int(rows["dimensions"][0]), int(rows["block"][0])
        unit = _unit(np.frombuffer(b"".join(rows["data"]), np.float64).reshape(-1, d))
        turned, blocks = unit @ rotation(d), block_slices(d)
        part = turned[:, blocks[block]].astype(np.float32)
        limit = budget * part.shape[1] / d + 1e-4
        half, one = np.einsum("ij,ij->i", part, part)[:, None] / -2, np.ones((len(part), 1), np.float32)
        # One product gives minus half the squared distance of every two rows.
        left, right = np.hstack([part, half, one]), np.hstack([part, one, half])
        visitor, tile = rows["visitor"].to_numpy(bool), rows["tile"].to_numpy()
        across = rows["tile_a"][0] != rows["tile_b"][0]
        links = LinkCount(rows["copies"].to_numpy())
        shares = np.array([(s.stop - s.start) / d for s in blocks])
        for a in range(0, len(rows), STEP):
            for b in range(a, len(rows), STEP):
                x, y = slice(a, a + STEP), slice(b, b + STEP)
                near = left[x] @ right[y].T >= np.float32(limit / -2)
                i, j = np.divmod(np.flatnonzero(near), near.shape[1])
                i, j = i + a, j + b
                fit = (i < j) & ~(visitor[i] & visitor[j]) & ((tile[i] != tile[j]) | (not across))
                i, j = i[fit], j[fit]
                for k in range(0, len(i), 50_000):
                    p, q = i[k : k + 50_000], j[k : k + 50_000]
                    linked = np.einsum("ij,ij->i", unit[p], unit[q]) >= min_cosine
                    p, q = p[linked], q[linked]
                    # Of all blocks that find a pair, the one where it lies closest for its size counts it.
                    apart = np.add.reduceat((turned[p] - turned[q]) ** 2, [s.start for s in blocks], axis=1) / shares
                    own = apart.argmin(axis=1) == block
                    links.add(p[own], q[own])
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "n_links": links.n, "hub": ids[links.label]})[links.n > 0]

    tiles = deal_tiles(cells, group, F.lit(1), TILE_VECTORS)
    found = materialize(tiles.groupBy(*group, "tile_a", "tile_b").applyInPandas(verify, LINK_COLUMNS), "links")
    linked = summarize_links(found).withColumnRenamed("id", "original")
    classes = originals.select("v", "copies", F.col("id").alias("original")).join(linked, "original", "left")
    return stored.join(classes, "v", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.col("copies") - 1 + F.coalesce("n_links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "original", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col) == F.col("component_id"))
