"""Packing, archives, mixing, embeddings and the two classifiers on small built tables."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import embedding_links, mixing, packing, quality, toxicity, warc
from orderlake.session import scratch_path


def best_fit(counts: dict[int, int], capacity: int) -> int:
    """Sequences that placing pieces one by one, longest first, into the tightest gap takes."""
    gaps: list[int] = []
    for size in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        fits = [g for g in gaps if g >= size]
        if fits:
            gaps.remove(min(fits))
        gaps.append(min(fits, default=capacity) - size)
    return len(gaps)


def test_plan_fills_sequences_exactly():
    rng = random.Random(5)
    for _ in range(20):
        counts = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(rng.randint(1, 30))}
        plan = packing.plan_sequences(counts, 64)
        held: dict[int, list[tuple[int, int]]] = {}
        for length, n in counts.items():
            rows = plan[plan[:, 0] == length]
            for rank in range(n):
                _, first_rank, per, first, offset = rows[rows[:, 1] <= rank][-1]
                nth = rank - first_rank
                held.setdefault(int(first + nth // per), []).append((int(offset + nth % per * length), length))
        for pieces in held.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= 64
        assert len(held) <= 1.05 * best_fit(counts, 64) + 1


def test_packed_documents_read_back(spark):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = ["", None, "One line.", "It's 12 o'clock  \n\n now<|endoftext|>", "word " * 3000, "Zürich, où ça?", "One line."]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "lost id", 7)], "doc_id long, text string, length int")
    packed = packing.pack_pieces(packing.cut_into_pieces(docs, capacity=128), capacity=128)
    rows = packed.collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 128 for r in pieces[1:]) and [r.piece for r in pieces] == list(range(len(pieces)))
    sequences = packing.assemble_sequences(packed).collect()
    assert sum(r.length for r in sequences) == sum(r.length for r in rows)
    assert all(len(r.token_ids) == 4 * r.length <= 512 for r in sequences)
    assert packing.pack_pieces(packing.cut_into_pieces(docs.limit(0))).count() == 0


def test_every_stretch_of_sequences_keeps_the_mix(spark):
    """Three sources of documents of very different length, read in the order of the sequences."""
    rng, lengths = random.Random(3), {"short": (5, 60), "middle": (200, 500), "long": (700, 1024)}
    rows = [(k, 0, rng.randint(*lengths[s]), s) for k, s in enumerate(rng.choice(["short"] * 12 + ["middle"] * 2 + ["long"]) for _ in range(12_000))]
    packed = packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long, source string")).toPandas()
    whole = packed.groupby("source")["length"].sum() / packed["length"].sum()
    stretch = packed["sequence_id"].rank(method="dense").astype(int) // 100
    tokens = packed.groupby([stretch, "source"])["length"].sum().unstack(fill_value=0)
    shares = tokens[tokens.sum(axis=1) > 90 * 1024].pipe(lambda t: t.div(t.sum(axis=1), axis=0))
    assert len(shares) > 10 and (shares - whole).abs().max().max() < 0.1


def test_pipeline_returns_training_data(spark, data_root):
    """The token ids of the last stage give the texts that went into it."""
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "A short text.", 2: "word " * 3000, 3: "Zürich, où ça?"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_root)
    pieces = sorted(packed.collect(), key=lambda r: r.piece)
    for i, text in texts.items():
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces if r.doc_id == i), "<u4").tolist()
        assert ids[-1] == 2 and tokenizer.decode(ids[:-1]) == text
    assert sum(len(r.token_ids) for r in packing.assemble_sequences(packed).collect()) == sum(len(r.token_ids) for r in pieces)


def test_archives_read_back(spark):
    long = "é<p>" * 5000
    marks = (warc.RECORD_START + "response\r\n\r\n") * 3 + "WARC/1.1"
    pages = [(1, "http://a", long), (2, "http://b c\r\n", long), (3, None, "x"), (4, "u", "x"), (5, "u", None), (6, "u", marks), (7, "u", long), (None, "u", "no id")]
    df = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string")
    path = scratch_path(spark, "archives")
    warc.write_archives(df, path, chunk_chars=4096)
    rows = {r.id: r for r in warc.read_archives(spark, path).collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        r = rows[None if i is None else str(i)]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i for i, r in rows.items() if r.record_type == "revisit"} == {"1", "2"}
    assert rows["1"].refers_to == "7" and rows["7"].segments > 1 and rows["3"].refers_to is None

    records = [r.value for r in spark.read.option("lineSep", warc.RECORD_START).text(path).collect() if r.value]
    heads = [dict(line.split(": ", 1) for line in r.split("\r\n\r\n")[0].split("\r\n")[1:]) for r in records]
    assert all({"WARC-Record-ID", "WARC-Date", "Content-Length"} <= h.keys() for h in heads)
    assert len({h["WARC-Record-ID"] for h in heads}) == len(heads) > len(pages)
    for record, head in zip(records, heads):
        assert record.startswith("continuation") == ("WARC-Segment-Origin-ID" in head) == (int(head.get("WARC-Segment-Number", 1)) > 1)
    warc.write_archives(df.limit(0), f"{path}-empty")
    assert warc.read_archives(spark, f"{path}-empty").collect() == []


def test_mix_meets_weights(spark):
    sizes = {"big": 600, "mid": 200, None: 60}
    rows = [(k, s, "w " * (1 + k % 5)) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, tokens int")
    mix = mixing.mix_sources(docs, max_passes=2.5, block_tokens=400)
    read = mix.groupBy("source").agg(F.sum("tokens").alias("t"), F.countDistinct("doc_id").alias("n")).collect()
    own = {s: sum(len(t.split()) for _, x, t in rows if x == s) for s in sizes}
    for r in read:
        assert r.n == sizes[r.source]
        exponent = mixing.exponent_for_passes(own["big"], own[None], 2.5)
        assert abs(r.t / own[r.source] - (own["big"] / own[r.source]) ** (1 - exponent)) < 0.1
    shares = mix.groupBy("block").agg((F.sum(F.when(F.col("source") == "big", F.col("tokens"))) / F.sum("tokens")).alias("s")).toPandas()["s"]
    assert shares.max() - shares.min() < 0.1
    assert mixing.repeat_documents(docs, max_passes=2.5).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_tiny_source_leaves_the_mix_alone(spark):
    """One document of a mistyped source, made up for this test, changes no other source's weight."""
    rows = [(k, "big" if k < 600 else "small", "w " * 50) for k in range(660)] + [(660, "smal", "two words")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_passes=1.5)
    read = {r.source: r.t for r in mix.groupBy("source").agg(F.sum("tokens").alias("t")).collect()}
    assert read["big"] == 30_000 and abs(read["small"] / 3000 - 1.5) < 0.05 and 2 <= read["smal"] <= 4


def test_exponent_reaches_entropy(spark):
    tokens = [900.0, 50.0, 30.0, 20.0]
    a = mixing.exponent_for_entropy(spark.createDataFrame([(t,) for t in tokens], "tokens double"), 0.8)
    weights = np.array(tokens) ** a
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 0.8 * math.log(4)) < 1e-3


@pytest.mark.parametrize("tile_vectors", [65_536, 64])
def test_embedding_links_match_brute_force(spark, monkeypatch, tile_vectors):
    monkeypatch.setattr(embedding_links, "TILE_VECTORS", tile_vectors)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    x = np.concatenate([c + rng.normal(size=(n, 32)) * s for c, n, s in zip(centres, [1, 40, 9, 8, 7, 6, 5, 4, 3, 2, 60, 1], np.linspace(0.1, 0.5, 12))])
    x = np.concatenate([x, x[:5], x[5:8] * 3]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.minimum(label, np.where(linked, label, len(x)).min(axis=1))
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None], [1.0, 2.0]]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)] + [(1000 + k, v, 0) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.link_embeddings(df).collect()}
    assert found == {k: (int(linked[k].sum()), int(label[k])) for k in range(len(x))} | {1000 + k: (0, 1000 + k) for k in range(len(odd))}


def test_classifiers_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.unionByName(spark.createDataFrame([(10**9, None, None, None, None), (10**9 + 1, "", "en", "src0", 0)], docs.schema))
    judged = quality.judge_quality(docs, labels).join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    assert judged.agg(F.avg((F.col("quality_keep") == (F.col("quality") == 1)).cast("double"))).first()[0] > 0.95
    scored = toxicity.score_toxicity(docs, labels)
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    test = scored.join(labels, "doc_id").where("held_out").toPandas()
    assert test[test.toxic == 0].predicted.mean() < 0.02
    assert test[test.toxic == 1].predicted.mean() > 0.6


def test_word_families_vote():
    """Invented words: two of one family count as such, one does not."""
    assert "grub*" in toxicity.stems_of("Grubling, a grubster!") and "grub*" not in toxicity.stems_of("grubling grubling")
    assert toxicity._wider("grubs*") == {"grub", "grubs", "grub*"} and toxicity._wider("grubs") == {"grub"}


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "a"), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.judge_quality(docs, labels).where("quality_keep").count() == 2
    assert toxicity.score_toxicity(docs, labels).where("predicted = 0").count() == 2
