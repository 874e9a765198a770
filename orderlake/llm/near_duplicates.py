"""Join documents whose word n-grams overlap, by MinHash banding and exact verification.

Documents that share a band of their MinHash signature are candidates. The numbers
of bands and rows follow from the recall wanted at the threshold. Candidates that
hang together are compared on their full n-gram sets, so only true links count.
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
from orderlake.operators.graph import connected_components
from orderlake.session import materialize, ship_package

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
ROWS = 6
#: N-grams that one task compares with as many others; a short document counts as LEAST_GRAMS.
TILE_GRAMS = 2**20
LEAST_GRAMS = 512
#: N-grams in more documents than this are counted by matrix products, rarer ones pair by pair.
COMMON = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands needed so that a pair at the threshold shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x100000001B3, np.uint64))


def word_grams(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; a shorter text is one run."""
    data = np.frombuffer("".join([w + " " for w in text.split()]).encode(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    starts = np.concatenate([[0], np.flatnonzero(data == 32)[:-1] + 1])
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    hashes = _mixed(np.add.reduceat((data + np.uint64(1)) * _powers(int(lengths.max()))[place], starts))
    width = min(words, len(hashes))
    n = len(hashes) - width + 1
    factors = _powers(width)
    return np.unique(_mixed(sum(hashes[k : k + n] * factors[k] for k in range(width))))


def band_hashes(grams: np.ndarray, factors: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of a non-empty n-gram set."""
    small = (grams >> np.uint64(32)).astype(np.uint32)
    signature = np.full(len(factors), 2**32 - 1, np.uint32)
    for k in range(0, len(small), 2048):
        np.minimum(signature, (factors[:, None] * small[None, k : k + 2048]).min(axis=1), out=signature)
    bands = signature.reshape(-1, rows).astype(np.uint64)
    return _mixed((bands * _powers(rows)).sum(axis=1) + _mixed(np.arange(1, len(bands) + 1, dtype=np.uint64)))


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets have in common, as a matrix."""
    n = len(sets)
    shared = np.zeros((n, n), np.float32)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.diff(np.append(starts, len(grams)))
    for size in range(2, COMMON + 1):
        rows = owner[starts[counts == size][:, None] + np.arange(size)]
        for a in range(size):
            for b in range(a + 1, size):
                np.add.at(shared, (rows[:, a], rows[:, b]), 1)
    common = np.flatnonzero(counts > COMMON)
    for k in range(0, len(common), 4096):
        part = common[k : k + 4096]
        holds = np.zeros((n, len(part)), np.float32)
        column = np.repeat(np.arange(len(part)), counts[part])
        holds[owner[np.concatenate([np.arange(starts[c], starts[c] + counts[c]) for c in part])], column] = 1
        shared += np.triu(holds @ holds.T, 1)
    return shared


def _signatures(docs: DataFrame, words: int, factors: np.ndarray, rows: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [word_grams(t.as_py(), words) for t in batch.column("text")]
            bands = [band_hashes(s, factors, rows).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy_key"), pa.array([len(s) for s in sets], pa.int32()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "copy_key", "grams", "bands"],
            )

    return docs.mapInArrow(sign, "id long, copy_key binary, grams int, bands array<long>")


def join_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, threshold: float = THRESHOLD,
    recall: float = RECALL, rows: int = ROWS,
) -> DataFrame:
    """Link documents whose sets of ``words``-word runs have a Jaccard similarity of at least ``threshold``.

    Returns one row per integer id: (``id_col``, class_id, n_links). ``class_id`` is the smallest id
    reachable over links, ``n_links`` the number of documents linked directly. Documents
    with equal texts are linked; they are compared once, whatever their number. A NULL text
    counts as empty; a text without words links only with equal ones. Rows that share an
    id are one document, of the text with the smallest digest; rows with a NULL id are left out.
    """
    ship_package()
    n_hashes = bands_for(threshold, recall, rows) * rows
    factors = np.random.default_rng(7).integers(0, 2**31, n_hashes, np.uint32) * np.uint32(2) + np.uint32(1)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("copy_key", F.unhex(F.md5("text")))
    signed = _signatures(texts, words, factors, rows).groupBy("id").agg(F.min(F.struct("copy_key", "grams", "bands")).alias("s"))
    signed = materialize(signed.select("id", "s.*"), "signatures")
    originals = materialize(
        signed.groupBy("copy_key").agg(F.min(F.struct("id", "grams", "bands")).alias("s"), F.count(F.lit(1)).alias("copies")).select("copy_key", "copies", "s.*"),
        "originals",
    )

    banded = originals.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    candidates = connected_components(banded.join(hubs, "band").select("id", "hub")).withColumnRenamed("node", "id")

    members = originals.select("id", "copy_key", "copies", "grams").join(candidates, "id")
    tiles = deal_tiles(members, ["component"], F.greatest("grams", F.lit(LEAST_GRAMS)), TILE_GRAMS)
    with_text = texts.join(tiles.drop("grams").hint("shuffle_hash"), ["id", "copy_key"]).drop("copy_key").dropDuplicates(["id", "tile_a", "tile_b"])

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        sets = [word_grams(t, words) for t in group["text"]]
        size, shared = np.array([len(s) for s in sets]), shared_grams(sets)
        near = (shared > 0) & (shared * (1 + threshold) >= threshold * (size[:, None] + size[None, :]) - 1e-3)
        if group["tile_a"][0] != group["tile_b"][0]:
            tile = group["tile"].to_numpy()
            near &= tile[:, None] != tile[None, :]
        links = LinkCount(group["copies"].to_numpy())
        links.add(*np.nonzero(near))
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "n_links": links.n, "hub": ids[links.label]})[links.n > 0]

    found = materialize(with_text.groupBy("component", "tile_a", "tile_b").applyInPandas(verify, LINK_COLUMNS), "links")
    linked = summarize_links(found).withColumnRenamed("id", "original")
    classes = originals.select("copy_key", "copies", F.col("id").alias("original")).join(linked, "original", "left")
    return signed.select("id", "copy_key").join(classes, "copy_key").select(
        F.col("id").alias(id_col), F.coalesce("component", "original").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The given rows without those whose document has a near duplicate of smaller id."""
    extra = join_near_duplicates(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id")).select(id_col)
    return docs.join(extra.hint("shuffle_hash"), id_col, "left_anti").select(*docs.columns)
