"""Score texts for toxicity with weakly supervised labels.

Many voters, each a word stem, a word family or a pattern, say "toxic" or nothing. Some stems come
from a short lexicon, most are found in labelled texts. A generative label model
estimates how often each voter fires on toxic and on clean texts, how far voters
repeat one another and how reliable the given labels are; a linear classifier then
learns its posterior labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.logistic import SAMPLE_ROWS, Logistic, held_out, sample_labels, sigmoid
from orderlake.session import ship_package

TOXIC_SCORE = 0.7
STEM_LENGTHS = (4, 5, 6, 7, 8)
FAMILY = "*"
MAX_STEMS = 500
#: Least log-likelihood gain for a stem to be taken from labelled texts; chance finds stay below it.
MIN_GAIN = 14.0

#: Stems of common insults, by language.
LEXICON = {
    "en": "idiot moron stupid scum trash loser clown pathet disgus worthl imbeci bastar",
    "de": "idiot dumm trottel abscha arschl versag wertlo widerl",
    "fr": "idiot stupid imbéci connar ordure crétin abruti pathét",
    "es": "idiota estúpi imbéci basura escori inútil patéti asquer",
}
PATTERNS = (r"\bshut up\b", r"\bgo to hell\b", r"\bi hate you\b", r"\byou(?:'re| are) (?:an? |so )?(?:idiot|stupid|worthless|disgusting|pathetic)")


def stems_of(text: str) -> set[str]:
    """Every word, without punctuation at its ends, and its first 4 to 8 letters.

    A stem that several different words share is there a second time, marked with
    ``FAMILY``: abuse draws on few word families, which ordinary texts touch only once.
    """
    words = {w.strip(".,;:!?\"'()") for w in set(text.lower().split())}
    shared = Counter(w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n)
    return words.union(shared, (s + FAMILY for s, n in shared.items() if n > 1)) - {""}


def _wider(stem: str) -> set[str]:
    """Shorter stems that vote wherever ``stem`` does."""
    plain = stem.removesuffix(FAMILY)
    shorter = {plain[:n] for n in STEM_LENGTHS if n < len(plain)}
    return shorter if plain == stem else shorter | {plain} | {s + FAMILY for s in shorter}


class Voters:
    """The stems and patterns that vote, and the features that their votes make."""

    def __init__(self, stems: list[str]):
        self.index = {s: k for k, s in enumerate(stems)}
        self.patterns = [re.compile(p, re.I) for p in PATTERNS]

    def votes(self, text: str) -> np.ndarray:
        fired = np.zeros(len(self.index) + len(self.patterns))
        fired[[self.index[s] for s in stems_of(text) & self.index.keys()]] = 1
        fired[len(self.index):] = [p.search(text) is not None for p in self.patterns]
        return fired

    def features(self, votes: np.ndarray) -> np.ndarray:
        total = votes.sum(axis=1)
        return np.column_stack([votes, total > 0, np.log1p(total)])


def find_stems(texts: DataFrame) -> list[str]:
    """Stems that mark toxic texts among (text, label): at most ``MAX_STEMS``, the shortest that tell."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label > 0)].update(stems_of(text))
        stems = list(seen[0].keys() | seen[1].keys())
        if stems:
            yield pd.DataFrame({"stem": stems, "toxic": [seen[1][s] for s in stems], "clean": [seen[0][s] for s in stems]})

    total, toxic = texts.agg(F.count(F.lit(1)), F.sum((F.col("label") > 0).cast("long"))).first()
    if not toxic or toxic == total:
        return []
    base = toxic / total
    share = (F.col("toxic") + 0.1) / (F.col("toxic") + F.col("clean") + 0.2)
    gain = F.col("toxic") * F.log(share / base) + F.col("clean") * F.log((1 - share) / (1 - base))
    found = (
        texts.mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((share > 0.8) & (gain > MIN_GAIN)).orderBy(gain.desc(), "stem").limit(MAX_STEMS).toPandas()["stem"]
    )
    chosen = set(found)
    return sorted(s for s in chosen if not _wider(s) & chosen)


def label_model(votes: np.ndarray, labels: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, by expectation maximisation over all voters.

    Each round estimates how often a voter fires on either class and the correlation of
    what voters do beyond that; voters that repeat one another share their weight. The
    given labels (1, 0 or NaN) are one more voter, whose errors are estimated too.
    """
    q = np.where(votes.any(axis=1), 0.9, prior / 10)
    given = ~np.isnan(labels)
    says = np.nan_to_num(labels)
    for _ in range(rounds):
        hit = (votes.T @ q + 0.5 * prior) / (q.sum() + prior)
        miss = (votes.T @ (1 - q) + 0.01) / (len(q) - q.sum() + 1)
        rest = votes - np.outer(q, hit) - np.outer(1 - q, miss)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        repeats = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeats, 1)
        weight = 1 / np.where(repeats > 0.3, repeats, 0).sum(axis=1).clip(1)
        fires, silent = np.log(hit / miss), np.log((1 - hit) / (1 - miss))
        share = np.clip(q.mean(), 1e-3, 0.5)
        right = np.clip((given * says * q).sum() / max((given * q).sum(), 1e-9), 0.5, 0.99)
        wrong = np.clip((given * says * (1 - q)).sum() / max((given * (1 - q)).sum(), 1e-9), 0.001, 0.5)
        annotator = given * np.where(says > 0, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        q = sigmoid(np.log(share / (1 - share)) + votes @ (weight * (fires - silent)) + (weight * silent).sum() + annotator)
    return q


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every text: (doc_id, held_out, score, predicted), ``predicted`` being 1 from a score of 0.7.

    Only the text enters a score. Labels (labels.toxic) are read outside the held-out third, and at
    most ``rows`` texts train the model. NULL and empty texts, like any text without votes,
    get the score of silence. Repeated rows are scored alike.
    """
    ship_package()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.join(F.broadcast(sample_labels(labels, "toxic", rows)), "doc_id").select("text", "label")
    voters = Voters(sorted({*" ".join(LEXICON.values()).split()} | {*find_stems(known)}))
    vote = F.pandas_udf(lambda t: t.map(lambda x: np.flatnonzero(voters.votes(x)).tolist()), "array<int>")
    sample = known.select("label", vote("text").alias("fired")).toPandas()
    votes = np.zeros((len(sample) + 2, len(voters.index) + len(PATTERNS)))
    for k, fired in enumerate(sample["fired"]):
        votes[k, list(fired)] = 1
    votes[-1] = 1  # one more text with all votes and one with none: both classes are there, however small the sample
    prior = float(np.clip(sample["label"].mean() if len(sample) else 0.1, 0.01, 0.5))
    model = Logistic(voters.features(votes), label_model(votes, np.append(sample["label"].to_numpy(float), [0, 1]), prior), ridge=0.1)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        return pd.Series(model.predict(voters.features(np.stack([voters.votes(t) for t in texts]))))

    scored = texts.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
