"""Mix sources of very different size into one training order with chosen weights.

A source's weight is its token share raised to an exponent below one, which lifts
small sources. The exponent is found by bisection, so that no source is repeated
more often than allowed or the mix reaches an entropy. Sources that together hold next to no
tokens have no say in it, but keep to the limit too. Each source is then read in
full passes, every pass in a new random order, and its tokens are spread evenly over
blocks: each block holds every source at its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize

MAX_PASSES = 1.5
#: The smallest sources that together hold at most this share of all tokens don't decide the exponent.
TAIL_SHARE = 0.001
BLOCK_TOKENS = 1_000_000
SLICE_DOCUMENTS = 10_000
PRECISION = 1e-9


def bisect(reached, low: float = 0.0, high: float = 1.0) -> float:
    """Smallest exponent in [low, high] for which ``reached`` holds, if it holds from there on."""
    while high - low > PRECISION:
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def exponent_for_passes(largest: float, smallest: float, max_passes: float) -> float:
    """The flattest mix in which the smallest source is read at most ``max_passes`` times.

    With the largest source read once, a source of share p is read (largest / p) ** (1 - exponent) times.
    """
    return bisect(lambda a: (1 - a) * math.log(largest / smallest) <= math.log(max_passes))


def smallest_beyond_tail(sources: DataFrame) -> int:
    """Tokens of the smallest source that decides the exponent, found among at most 64 classes of size."""
    classes = sources.groupBy(F.floor(F.log2("tokens")).alias("size")).agg(F.min("tokens").alias("least"), F.sum("tokens").alias("tokens")).collect()
    total, held = sum(c.tokens for c in classes), 0
    for c in sorted(classes, key=lambda c: c.size):
        held += c.tokens
        if held > TAIL_SHARE * total:
            return c.least
    return 1


def exponent_for_entropy(sources: DataFrame, target: float, steps: int = 32) -> float:
    """The largest exponent whose mix has at least ``target`` times the entropy of equal weights.

    Each round evaluates ``steps`` exponents in one aggregate over the sources, so any
    number of sources stays on the executors.
    """
    low, high = 0.0, 1.0
    log_p = F.log(F.col("tokens").cast("double"))
    while high - low > 1e-6:
        tries = [low + (high - low) * k / steps for k in range(steps + 1)]
        sums = [f(F.exp(a * log_p)) for a in tries for f in (F.sum, lambda w: F.sum(w * log_p))]
        row = sources.agg(F.count(F.lit(1)), *sums).first()
        entropy = [math.log(z) - a * s / z for a, z, s in zip(tries, row[1::2], row[2::2])]
        good = [a for a, h in zip(tries, entropy) if h >= target * math.log(max(row[0], 1)) - 1e-12] or [0.0]
        low, high = max(good), min([a for a in tries if a > max(good)], default=max(good))
    return low


def count_tokens(text: Column) -> Column:
    """Words of a text, a stand-in for tokens; at least 1."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    max_passes: float = MAX_PASSES, target_entropy: float | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 1,
) -> DataFrame:
    """The training order: (``id_col``, ``source_col``, tokens, pass, block, position), one row per reading.

    Every document is read at least once, since the budget is the least at which the source
    lifted least is read in full; smaller sources are read again until their weight is
    met. Sorting by (block, position) gives the mix. Rows that share an id are one
    document of the smallest of their sources; NULL is a source, and an id, of its own.
    """
    known = materialize(
        docs.groupBy(F.col(id_col).alias("id")).agg(F.min(source_col).alias("source"), F.sum(count_tokens(F.col(text_col))).alias("tokens")),
        "mix-documents",
    )
    sources = known.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    largest = sources.agg(F.max("tokens")).first()[0]
    limit = math.inf if target_entropy is not None else max(float(max_passes), 1.0)
    if largest is None:
        largest, exponent = 1, 1.0
    elif target_entropy is not None:
        exponent = exponent_for_entropy(sources, target_entropy)
    else:
        exponent = exponent_for_passes(largest, smallest_beyond_tail(sources), max_passes)

    passes = F.least(F.pow(F.lit(float(largest)) / F.col("tokens"), F.lit(1 - exponent)), F.lit(limit))
    budgets = sources.select(
        F.col("source").alias("s"), (F.round(passes * F.col("tokens"))).cast("long").alias("budget"), F.col("tokens").alias("source_tokens"),
        F.ceil(F.col("n") / SLICE_DOCUMENTS).cast("int").alias("slices"),
    )
    total = budgets.agg(F.sum("budget")).first()[0] or 1
    blocks = max(1, round(total / block_tokens))

    readings = (
        known.join(budgets, known["source"].eqNullSafe(budgets["s"])).drop("s")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil((F.col("budget") - 0.5) / F.col("source_tokens")).cast("int") - 1)))
        .withColumn("order", F.xxhash64(F.lit(seed), "pass", "id"))
        .withColumn("slice", F.pmod(F.shiftright("order", 32), F.col("slices")))
    )
    # A running total in two steps, so that a large source is ordered by many tasks.
    slice_sums = readings.groupBy("source", "pass", "slice").agg(F.sum("tokens").alias("slice_tokens"))
    earlier = Window.partitionBy("source", "pass").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slice_sums.select(
        F.col("source").alias("s"), F.col("pass").alias("p"), F.col("slice").alias("c"), F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0)).alias("slice_start")
    )
    within = Window.partitionBy("source", "pass", "slice").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    running = readings.withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    placed = running.join(
        starts, running["source"].eqNullSafe(starts["s"]) & (running["pass"] == starts["p"]) & (running["slice"] == starts["c"])
    ).withColumn("at", F.col("pass") * F.col("source_tokens") + F.col("slice_start") + F.col("before"))
    share = F.col("at") / F.col("budget")
    return placed.where((F.col("at") < F.col("budget")) | (F.col("pass") == 0)).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "tokens", "pass",
        F.least(F.floor(share * blocks), F.lit(blocks - 1)).alias("block"), F.xxhash64(F.lit(seed), "order", "id").alias("position"),
    )


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Every row of ``docs`` as often as the mix reads its document; options as for ``mix_sources``."""
    readings = mix_sources(docs, id_col, **options).groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).cast("int").alias("times"))
    # The document travels as one column, so its columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("doc_key"))
    joined = rows.join(readings.hint("shuffle_hash"), F.col("doc_key").eqNullSafe(F.col("id")))
    return joined.withColumn("reading", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")
