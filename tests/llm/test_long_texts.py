"""Very long texts, long white space and clashing column names in the text operators. All input is made up."""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import mixing, packing, pii, quality


def test_many_addresses_in_one_text(spark):
    text = "é e-mail " + ", ".join(f"user{i}@host{i}.example.com" for i in range(5000)) + " or call +44 20 7946 0958 today"
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, _pii_spans string")
    spans = pii.find_personal_data(docs).first().pii_spans
    emails = [(m.start(), m.end()) for m in re.finditer(r"user\d+@host\d+\.example\.com", text)]
    assert [(s.start, s.end) for s in spans if s.kind == "email"] == emails
    assert [text[s.start : s.end] for s in spans if s.kind == "phone"] == ["+44 20 7946 0958"]
    # The word "e-mail" stands near the first addresses, "call" near the phone number.
    assert spans[0].score > spans[2000].score and spans[-1].score > 0.8
    masked = pii.mask_personal_data(docs).first()
    assert masked.text == "é e-mail " + ", ".join(["[EMAIL]"] * 5000) + " or call [PHONE] today" and masked._pii_spans == "x"


def test_long_white_space_is_packed(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_000_000, "x \n" * 10 + " \t" * 150_000 + "y<|endoftext|>"]
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL_FILE))
    model.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for row in packing.cut_into_pieces(docs).orderBy("doc_id", "start").collect():
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.token_ids, packing.ID_TYPE).tolist())
    assert found == {n: [*model.encode(t, add_special_tokens=False).ids, 2] for n, t in enumerate(texts)}


def test_any_column_names_survive(spark):
    names = ["_host", "_path", "host", "path", "_id", "id", "times", "path_rate", "evidence", "_evidence", "doc", "h", "s"]
    docs = spark.createDataFrame([(n, f"some words {n}", "web", "en") for n in range(6)], "doc_id long, text string, source string, lang string")
    docs = docs.withColumns({n: F.lit(n) for n in names})
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    judged = quality.judge_quality(docs, labels)
    assert judged.columns == [*docs.columns, "quality_score", "quality_keep"]
    for result in (judged, mixing.repeat_documents(docs)):
        rows = result.collect()
        assert {r.doc_id for r in rows} == set(range(6)) and all(r[n] == n for r in rows for n in names)
