"""Judge document quality from the text and from the sites it comes from.

A classifier gives evidence from the text alone. Sites (hosts, and paths within
them) have their own share of good documents, estimated from that evidence: a site
with few documents is drawn towards its host, and a small host towards the whole
corpus, as strongly as the spread between sites suggests (empirical Bayes).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.logistic import SAMPLE_ROWS, Logistic, sample_labels
from orderlake.session import materialize, ship_package

KEEP_SCORE = 0.5
#: Bounds of the number of documents that a site's prior counts for.
LEAST_STRENGTH, MOST_STRENGTH = 10.0, 1e6


def text_features(text: str) -> np.ndarray:
    """Shares of kinds of characters, repetition of words and lines, and length."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256) / max(len(data), 1)
    words, lines = text.split(), text.split("\n")
    ends = sum(counts[list(b".,;:?")])
    return np.array([
        counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), counts[32], ends,
        counts[33], counts[124], counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum() - ends,
        len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines), len(text) / max(len(words), 1) / 10,
        np.log1p(len(words)), float(sum(map(str.isupper, words))) / max(len(words), 1),
    ])


def fit_text_classifier(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[Logistic | None, float]:
    """Classifier and share of good documents from at most ``rows`` labelled documents (labels.quality 1 or 0).

    Without both kinds of label there is no classifier.
    """
    features = F.pandas_udf(lambda texts: texts.map(lambda t: text_features(t).tolist()), "array<double>")
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample_labels(labels, "quality", rows)), "doc_id")
    known = sample.select("label", features("text").alias("x")).toPandas()
    if known["label"].nunique() < 2:
        return None, 0.5
    return Logistic(np.stack(known["x"]), known["label"].to_numpy()), float(known["label"].mean())


def _strength(groups: DataFrame, prior: Column) -> float:
    """Documents that a prior counts for, from how far sites differ beyond chance."""
    rate = F.col("good") / F.col("n")
    row = groups.agg(F.avg(F.pow(rate - prior, F.lit(2))), F.avg(prior * (1 - prior) / F.col("n")), F.avg(prior * (1 - prior))).first()
    if row[0] is None:
        return LEAST_STRENGTH
    between = max(row[0] - row[1], row[2] / MOST_STRENGTH, 1e-12)
    return min(max(row[2] / between - 1, LEAST_STRENGTH), MOST_STRENGTH)


def site_priors(scored: DataFrame) -> DataFrame:
    """Shrunken share of good documents for every (host, path) of (host, path, evidence)."""
    paths = materialize(scored.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count(F.lit(1)).alias("n")), "sites")
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = F.lit(float(good / n) if n else 0.5)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    k = _strength(hosts, overall)
    hosts = hosts.select(F.col("host").alias("h"), ((F.col("good") + k * overall) / (F.col("n") + k)).alias("host_rate"))
    placed = paths.join(hosts, paths["host"].eqNullSafe(hosts["h"])).drop("h")
    k = _strength(placed, F.col("host_rate"))
    rate = (F.col("good") + k * F.col("host_rate")) / (F.col("n") + k)
    return materialize(placed.select("host", "path", "host_rate", rate.alias("path_rate")), "site-priors")


def judge_quality(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``quality_keep`` to all rows and columns of ``docs``.

    NULL text counts as empty; a NULL host or path is a site of its own; repeated rows are
    judged alike. Columns of the two new names are replaced, others may have any name. If no classifier can be
    learned, every document scores 1. Scores are computed twice, once for the sites' totals
    and once for the result, so that texts need not be shuffled or stored.
    """
    ship_package()
    columns = [c for c in docs.columns if c not in ("quality_score", "quality_keep")]
    model, base = fit_text_classifier(docs, labels)
    if model is None:
        return docs.select(*columns, F.lit(1.0).alias("quality_score"), F.lit(True).alias("quality_keep"))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        return pd.Series(model.predict(np.stack([text_features(t) for t in texts])))

    seen = evidence(F.coalesce("text", F.lit("")))
    sites = site_priors(docs.select(F.col(host_col).alias("host"), F.col(path_col).alias("path"), seen.alias("evidence")))
    within = lambda p: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    odds = lambda p: F.log(within(p) / (1 - within(p)))
    # The document travels as one column, so its columns may have any names.
    judged = docs.select(F.struct(*columns).alias("doc"), F.col(host_col).alias("h"), F.col(path_col).alias("p"), seen.alias("evidence"))
    joined = judged.join(sites, F.col("h").eqNullSafe(F.col("host")) & F.col("p").eqNullSafe(F.col("path")))
    score = 1 / (1 + F.exp(-(odds(F.col("evidence")) + odds(F.col("path_rate")) - odds(F.lit(base)))))
    return joined.withColumn("score", score).select(
        "doc.*", F.col("score").alias("quality_score"), (F.col("score") >= KEEP_SCORE).alias("quality_keep"))
