"""Remove lines, paragraphs and longer passages that an earlier document already holds.

Every whole line and every paragraph (lines up to a blank one) of at least ``UNIT_WORDS`` words
is hashed, without case and punctuation. The digests are grouped over all documents, and
the occurrence in the document of smallest id is kept. Shorter lines stay, unless their paragraph goes.

A passage copied into the middle of a line is no unit of its own. So lines are also cut at punctuation
and capitalised words, and every run of ``MIN_WORDS`` words that starts or ends at a cut is
hashed alike. Words go only where they stood together before, however common each of them is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize, ship_package

#: Words of the shortest line or paragraph that is removed when repeated: headings and stock phrases stay.
UNIT_WORDS = 20
#: Words that must stand together in an earlier document where no whole line is repeated.
MIN_WORDS = 30
PUNCTUATION = ".,;:!?"
SPAN = "struct<start:int,end:int>"
STARTS_UNIT, ENDS_UNIT = 1, 2
#: Runs are hashed as polynomials modulo 2**64; the base is odd, so it has an inverse.
BASE = 0x9E3779B97F4A7C15


class Words(dict):
    """Digest of each word without case and punctuation, its two low bits telling whether a unit starts or ends there."""

    def __missing__(self, word: str) -> int:
        cut = STARTS_UNIT * word[0].isupper() + ENDS_UNIT * (word[-1] in PUNCTUATION)
        self[word] = value = xxhash.xxh3_64_intdigest(word.lower().strip(PUNCTUATION)) & ~3 | cut
        return value


def units(text: str, known: Words, min_words: int = MIN_WORDS, unit_words: int = UNIT_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end (exclusive) and 64-bit digest of every line, paragraph and run of ``min_words`` words at a cut.

    Stretches without a cut are also cut every ``min_words`` words, so runs cover a copied stretch whole.
    """
    words: list[str] = []
    lines, paragraphs = [0], [0]
    for line in text.split("\n"):
        own = line.split()
        words += own
        (lines if own else paragraphs).append(len(words))
    n = len(words)
    if n < min(min_words, unit_words):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    values = np.fromiter(map(known.__getitem__, words), np.uint64, n)
    cut = np.zeros(n + 1, bool)
    cut[lines] = True
    cut[:-1] |= values & np.uint64(STARTS_UNIT) > 0
    cut[1:] |= values & np.uint64(ENDS_UNIT) > 0
    place = np.arange(n + 1)
    since = place - np.maximum.accumulate(np.where(cut, place, 0))
    runs = np.flatnonzero((since % min_words == 0)[: max(n - min_words + 1, 0)] | cut[min_words:])
    # A paragraph of one line is that line.
    whole = np.array(sorted({*zip(lines, lines[1:]), *zip(paragraphs, [*paragraphs[1:], n])}), np.int64)
    whole = whole[whole[:, 1] - whole[:, 0] >= unit_words]
    first, end = np.concatenate([whole[:, 0], runs]), np.concatenate([whole[:, 1], runs + min_words])
    powers, inverses = (np.cumprod(np.full(n, b, np.uint64)) for b in (BASE, pow(BASE, -1, 2**64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values >> np.uint64(2)) * powers)])
    return first, end, ((sums[end] - sums[first]) * inverses[first]).view(np.int64)


def repeated_spans(text: str, repeated: np.ndarray, known: Words, min_words: int = MIN_WORDS, unit_words: int = UNIT_WORDS) -> list[tuple[int, int]]:
    """Spans of the units seen before, in other documents or earlier in this text."""
    first, end, digests = units(text, known, min_words, unit_words)
    if not len(first):
        return []
    order = np.argsort(first, kind="stable")
    first, end, digests = first[order], end[order], digests[order]
    _, earliest, which = np.unique(digests, return_index=True, return_inverse=True)
    again = np.isin(digests, repeated) | (first >= end[earliest][which])
    if not again.any():
        return []
    borders = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    borders[0] = 0
    change = np.zeros(len(borders) + 1, np.int64)
    np.add.at(change, first[again] + 1, 1)
    np.add.at(change, end[again] + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0))
    return [(borders[a], borders[b]) for a, b in zip(edges[::2], edges[1::2])]


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, unit_words: int = UNIT_WORDS,
) -> DataFrame:
    """Every row of (``id_col``, ``text_col``) with repeated lines, paragraphs and passages removed and listed in ``removed``.

    ``removed`` holds start and end (exclusive) in code points of the given text. Ids rank documents: the
    smallest keeps a passage. Rows that share an id are one document and don't lose text to each
    other; a row with a NULL id keeps its text and takes none from others, and a NULL text stays NULL.
    64-bit digests suffice at any size: one chance match is far shorter than a passage.
    """
    ship_package()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = Words()
            found = [np.unique(units(t.as_py(), known, min_words, unit_words)[2]) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "digests"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashed = materialize(rows.dropna().mapInArrow(digest, f"id {id_type}, digests array<long>"), "digests")
    seen = hashed.select("id", F.explode("digests").alias("digest"))
    first = seen.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") < F.col("last"))
    marks = seen.join(first, "digest").where(F.col("id") > F.col("first")).groupBy("id").agg(F.collect_list("digest").alias("digests"))

    @F.pandas_udf(f"array<{SPAN}>")
    def spans(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        none, known = np.empty(0, np.int64), Words()
        return pd.Series([
            [{"start": a, "end": b} for a, b in repeated_spans(t or "", none if r is None else np.asarray(r), known, min_words, unit_words)] for t, r in zip(texts, repeated)
        ], dtype=object)

    found = rows.join(marks.hint("shuffle_hash"), "id", "left").withColumn("removed", spans("text", "digests"))
    kept = F.aggregate(
        "removed", F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")),
        lambda acc, s: F.struct(s["end"].alias("at"), F.concat(acc["kept"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"])).alias("kept")),
        lambda acc: F.concat(acc["kept"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))),
    )
    return found.select(F.col("id").alias(id_col), F.when(F.size("removed") > 0, kept).otherwise(F.col("text")).alias(text_col), "removed")
