"""Pack tokenized documents into fixed-length training sequences, wasting few places.

Documents longer than a sequence are cut; everything else is placed whole. Pieces
above a third of a sequence are matched greedily, two to a sequence at most, and
smaller ones then fill the tightest gap that takes them. Only the number of pieces
of each length matters for that, so the plan is made from a histogram of at most
``capacity`` lengths, whatever the size of the corpus, and each piece finds its
place by its rank among the pieces of its length.

The plan opens sequences from long pieces to short ones. Their numbers are then spread, so
that reading sequences by number keeps the mix of lengths, and of sources, that the corpus has.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize, ship_package

#: Token ids are stored as little-endian unsigned 32-bit numbers.
ID_TYPE = "<u4"
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary for a slower library, which takes white space of any length.
MODEL_FILE = "byte_bpe_50k.json"
LONG_SPACE = re.compile(r"\s{100000}")
#: How this vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_SLICES = 64
#: Sequence n gets the number n * SPREAD modulo 2**62. SPREAD is odd, so no two share one, and close to the
#: golden section of 2**62, so that neighbours in the plan lie far apart and every stretch holds its share of each.
SPREAD = 0x9E3779B97F4A7C15 >> 2
PIECE_COLUMNS = "piece int, start long, length long, token_ids binary"


def _encoder(ranks_text: bytes, model_text: str) -> Callable[[str], list[int]]:
    """Token ids of a text; special tokens' names in it are ordinary text."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_text.splitlines())}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if len(text) < 100_000 or not LONG_SPACE.search(text):
            return fast.encode_ordinary(text)
        from tokenizers import Tokenizer

        thorough = Tokenizer.from_str(model_text)
        thorough.encode_special_tokens = True
        return thorough.encode(text, add_special_tokens=False).ids

    return encode


def cut_into_pieces(
    docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity``.

    Returns (``id_col``, piece, start, length, token_ids). ``end_id`` closes every
    document, so a NULL or empty text is one piece of one token. A long document is cut
    from its end into full pieces, the first piece taking what is left over. Repeated
    rows give repeated pieces. ``tokenizer_dir`` (default: ``TOKENIZER_DIR``) is read on
    the driver only; the vocabulary, a few MB, travels with the tasks.
    """
    ship_package()
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as ranks, open(os.path.join(folder, MODEL_FILE), encoding="utf-8") as model:
        ranks_text, model_text = ranks.read(), model.read()
    end = np.array([end_id], ID_TYPE).tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(ranks_text, model_text)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.array(encode(text), ID_TYPE).tobytes() + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))] if n > capacity else [(doc, 0, 0, n, ids)]
                if len(rows) > 2000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    columns = ["id", "piece", "start", "length", "token_ids"]
    # Ids travel as text so that NULL ids and any id type survive.
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cut = texts.mapInPandas(pieces, f"id string, {PIECE_COLUMNS}")
    return cut.select(F.col("id").cast(id_type).alias(id_col), *columns[1:])


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, per sequence, first sequence, offset).

    From its first rank on, each row fills consecutive sequences with ``per sequence``
    pieces each, starting at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, how many) by free places
    opened = 0

    def put(length: int, per: int, first: int, n: int, offset: int) -> None:
        plan.append((length, placed[length], per, first, offset))
        placed[length] += n
        left[length] -= n

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((x for x in large if x <= min(a, capacity - a) and left[x] > (x == a)), None)
            n = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
            put(a, 1, opened, n, 0)
            if b is not None:
                put(b, 1, opened, n, a)
            gaps[capacity - a - (b or 0)].append((opened, n))
            opened += n

    for size in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[size]:
            gap = next((g for g in range(size, capacity + 1) if gaps[g]), None)
            if gap is None:
                n = -(-left[size] // (capacity // size))
                gaps[capacity].append((opened, n))
                opened, gap = opened + n, capacity
            first, n = gaps[gap].pop()
            per = gap // size
            full = min(n, left[size] // per)
            if full:
                put(size, per, first, full * per, capacity - gap)
                gaps[gap - per * size].append((first, full))
            rest = min(left[size], per) if full < n else 0
            if rest:
                put(size, rest, first + full, rest, capacity - gap)
                gaps[gap - rest * size].append((first + full, 1))
            if (spare := n - full - bool(rest)) > 0:
                gaps[gap].append((first + n - spare, spare))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def spread_numbers(sequences: np.ndarray) -> np.ndarray:
    """Distinct numbers from 0 to 2**62 for sequences in the order of the plan."""
    return (sequences.astype(np.uint64) * np.uint64(SPREAD) & np.uint64(2**62 - 1)).astype(np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    All given columns travel along, so leave out what the result need not carry. The
    pieces are stored once in the shared folder, because their counts and their ranks
    must come from the same rows. Sequence ids have gaps; sorted by them, any stretch of
    sequences has nearly the lengths and sources of the whole.
    """
    ship_package()
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = materialize(pieces.select(*columns), "pieces")
    sliced = stored.withColumn("_slice", F.pmod(F.xxhash64(*[c for c in columns if c != "token_ids"]), F.lit(RANK_SLICES)).cast("int"))
    tally = sliced.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values(["length", "_slice"])
    plan = plan_sequences({int(k): int(v) for k, v in tally.groupby("length")["n"].sum().items()}, capacity)
    before = np.zeros((capacity + 1, RANK_SLICES), np.int64)
    before[tally["length"], tally["_slice"]] = tally.groupby("length")["n"].cumsum() - tally["n"]

    ranked = sliced.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_slice").orderBy(F.xxhash64(*columns[:2]))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shift = 2**44
        starts = plan[:, 0] * shift + plan[:, 1]
        for batch in batches:
            length = batch["length"].to_numpy(np.int64)
            rank = before[length, batch["_slice"].to_numpy()] + batch["_rank"].to_numpy(np.int64) - 1
            _, first_rank, per, first, offset = plan[np.searchsorted(starts, length * shift + rank, "right") - 1].T
            nth = rank - first_rank
            yield batch[columns].assign(sequence_id=spread_numbers(first + nth // per), offset=offset + nth % per * length)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Join the token ids of each packed sequence: (sequence_id, length, token_ids), at most ``capacity`` each."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids", "length")))
    whole = F.aggregate(F.col("parts"), F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select("sequence_id", "length", whole.alias("token_ids"))
