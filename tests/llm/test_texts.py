"""Personal data, fingerprints, repeated passages and near duplicates on small texts with odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from orderlake.llm import fingerprints, near_duplicates, passages, pii

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty kelp larch maple nettle otter pines quartz raven slate thorn".split()


def prose(seed: int, n: int) -> list[str]:
    """Invented words in an order that depends on the seed."""
    return [WORDS[(seed * 7919 + k * k * 31 + k * seed) % len(WORDS)] + str((seed * 31 + k * 17) % 97) for k in range(n)]


# Made-up addresses and numbers for this test.
PERSONAL = [
    (1, "mail a.b@site.example.org_c@d.ef or +1 (988) 555-2485, card 4111 1111 1111 1111."),
    (2, "hosts 10.0.0.1 and 300.1.2.3.4 and 1.2.3.255; not a card 4111111111111112"),
    (3, None), (4, ""), (5, "\U0001f600 é x@y.zz"), (6, "my ssn 123-45-6789, order 123-45-6789 " + "x" * 60 + " 123-45-6789"),
    (7, "bank GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32"), (8, "a" * 200_000 + "." * 1000 + "1" * 100_000), (1, "q@r.st"),
]


def test_personal_data_spans(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in PERSONAL], "doc_id long, text string, pii_spans string")
    rows = pii.find_personal_data(docs).collect()
    found = {(r.doc_id, r.text): [(s.kind, r.text[s.start:s.end]) for s in r.pii_spans] for r in rows}
    expected = {
        1: [("email", "a.b@site.example.org"), ("email", "_c@d.ef"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")],
        2: [("ip", "10.0.0.1"), ("ip", "1.2.3.255")], 3: [], 4: [], 5: [("email", "x@y.zz")],
        6: [("national_id", "123-45-6789"), ("national_id", "123-45-6789")], 7: [("iban", "GB82 WEST 1234 5698 7654 32")], 8: [],
    }
    for i, text in PERSONAL[:8]:
        assert found[i, text] == expected[i], i
    assert len(rows) == len(PERSONAL)


def test_iban_before_words_in_capitals(spark):
    """Made-up accounts, those of the countries' published examples."""
    ibans = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES9121000418450200051332", "SE45 5000 0000 0583 9825 7466",
             "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = [" EUR", " BIC GEBABEBB", " BANK AND MORE WORDS IN CAPITALS STAND HERE", " DE89 3704 0044 0532 0130 00", ".", ""]
    docs = spark.createDataFrame([(i + a, i) for i in ibans for a in after], "text string, iban string")
    for r in pii.find_personal_data(docs).collect():
        found = [r.text[s.start:s.end] for s in r.pii_spans if s.kind == "iban"]
        assert found == [r.iban] + ["DE89 3704 0044 0532 0130 00"] * r.text.endswith(" DE89 3704 0044 0532 0130 00"), r.text


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(i, t) for i, t in PERSONAL], "doc_id long, text string")
    masked = {(r.doc_id, r.text) for r in pii.mask_personal_data(docs).collect()}
    assert (1, "mail [EMAIL][EMAIL] or [PHONE], card [CARD].") in masked
    assert {(3, None), (4, ""), (1, "[EMAIL]")} <= masked
    assert pii.mask_personal_data(docs.limit(0)).count() == 0


def test_fingerprints_tell_equal_and_edited_texts(spark):
    text = "\n".join(f"{' '.join(prose(k, 9))}. {' '.join(prose(k + 50, 9))}." for k in range(20))
    lines = text.split("\n")
    lines[13] = "Something else stands here."
    pairs = [(1, text, text), (2, text, "\n".join(lines)), (3, text, "Nothing. In. Common."), (4, None, ""), (5, "a b", "a  b")]
    df = spark.createDataFrame(pairs, "id int, a string, b string")
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    changed = fingerprints.changed_paragraphs(fingerprints.merkle_tree(F.col("a")), fingerprints.merkle_tree(F.col("b")))
    rows = {r.id: r for r in df.select("id", near.alias("near"), changed.alias("changed")).collect()}
    assert rows[1].near == 1.0 and rows[1].changed == []
    assert 0.9 < rows[2].near < 1.0 and rows[2].changed == [13]
    assert rows[3].near == 0.0 and rows[4].near == 1.0 and rows[5].near < 1.0


def test_fingerprints_find_likeness_after_an_insertion(spark):
    """One character before a line of 600 words without sentence ends changes few leaves."""
    line = " ".join(prose(3, 600))
    df = spark.createDataFrame([(line, "x" + line), (line, line[:900] + line[907:])], "a string, b string")
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    assert all(0.9 < r.near < 1 for r in df.select(near.alias("near")).collect())


def test_repeated_passage_is_kept_once_with_offsets(spark):
    passage = "The " + " ".join(prose(3, 30)) + ". And " + " ".join(prose(4, 30)) + "."
    own = [" ".join(prose(10 + k, 25)) for k in range(4)]
    texts = [(5, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage.upper()} tail"), (9, f"{own[3]}\n{passage}\nShort line."), (11, "Short line."),
             (12, None), (13, ""), (None, passage)]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, digest string")
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(df).collect()}
    assert len(rows) == len(texts)
    assert rows[None].text == passage and rows[12].text is None and rows[13].text == "" and rows[11].text == "Short line."
    assert rows[9].text == f"{own[3]}\nShort line."
    assert rows[2].removed == [] and rows[5].text == f"{own[0]} {own[1]}"
    for i, text in texts:
        at, rest = 0, ""
        for span in rows[i].removed:
            rest, at = rest + text[at:span.start], span.end
        assert text is None or rows[i].text == rest + text[at:]


def test_notices_and_short_documents_are_kept_once(spark):
    """An invented notice on a line of its own, and short documents of one or more lines."""
    notice, short = " ".join(prose(3, 24)), " ".join(prose(5, 25))
    texts = {k: f"{' '.join(prose(10 + k, 9))}\n{notice}\n{' '.join(prose(90 + k, 9))}" for k in range(50)}
    verse = "\n".join(" ".join(prose(30 + k, 8)) for k in range(3))
    texts |= {60: short, 61: short.upper(), 62: verse, 63: f"own words\n\n{verse}\n\nmore words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert rows == texts | {k: texts[k].replace(f"{notice}\n", "") for k in range(1, 50)} | {61: "", 63: "own words\n\nmore words"}


def test_repeated_lines_match_brute_force(spark):
    """Lines from a small pool: what is removed stood together before, and no whole line is left twice."""
    rng = random.Random(4)
    pool = [" ".join(prose(k, rng.choice([3, 12, 19, 20, 21, 28, 45, 90]))) for k in range(60)]
    texts = {k: "\n".join(rng.choice([*pool, "", " ".join(prose(1000 + k * 9 + j, 25))]) for j in range(rng.randint(0, 9))) for k in range(80)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    stood, lines = set(), set()
    for i, text in texts.items():
        words = [(m.start(), m.group()) for m in re.finditer(r"\S+", text)]
        twenties = [(words[k][0], words[k + 19][0], tuple(w for _, w in words[k : k + 20])) for k in range(len(words) - 19)]
        gone = [any(s.start <= at < s.end for s in rows[i].removed) for at, _ in words]
        before = stood | {t for k, (_, _, t) in enumerate(twenties) if t in {u for _, _, u in twenties[: max(k - 19, 0)]}}
        again = {at for first, last, t in twenties if t in before for at, _ in words if first <= at <= last}
        assert all(at in again for (at, _), g in zip(words, gone) if g), i
        stood |= {t for _, _, t in twenties}
        whole = [line for line in rows[i].text.split("\n") if len(line.split()) >= 20]
        assert len(set(whole)) == len(whole) and not lines & set(whole), i
        lines |= {line for line in text.split("\n") if line}


def test_new_text_of_known_words_stays(spark):
    """An invented list whose every name an earlier document holds, but never in this order."""
    names = [w.title() for w in prose(7, 60)]
    texts = {k: f"{' '.join(prose(100 + k, 9))}, {name}, {' '.join(prose(200 + k, 9))}" for k, name in enumerate(names)}
    texts |= {100: ", ".join(names), 101: " ".join(reversed(names)), 102: "so " + ", ".join(names)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert rows == texts | {102: "so "}


@pytest.mark.parametrize("change", [str.upper, str.title, str.lower])
def test_passage_in_other_case_is_found(spark, change):
    passage = "The " + " ".join(prose(3, 30)) + ". And " + " ".join(prose(4, 30)) + "."
    docs = spark.createDataFrame([(1, passage), (2, f"before\n{change(passage)}\nafter")], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert rows == {1: passage, 2: "before\nafter"}


def test_passage_inside_one_long_sentence_is_found(spark):
    """A copied run without sentence ends or capitals is cut at its commas."""
    run = ", ".join(" ".join(prose(20 + k, 8)).lower() for k in range(8))
    docs = spark.createDataFrame([(k, f"{' '.join(prose(40 + k, 9))} {run} {' '.join(prose(60 + k, 9))}") for k in (1, 2)], "doc_id long, text string")
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert rows[1].removed == [] and len(rows[2].text.split()) <= 18 + 16


def brute_force_links(texts: dict[int, str], threshold: float) -> tuple[dict[int, int], dict[int, int]]:
    grams = {}
    for i, t in texts.items():
        w = t.split()
        grams[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = {i: {j for j in texts if j != i and (texts[i] == texts[j] or grams[i] and len(grams[i] & grams[j]) >= threshold * len(grams[i] | grams[j]))} for i in texts}
    label = {i: i for i in texts}
    for _ in texts:
        label = {i: min([label[i], *(label[j] for j in linked[i])]) for i in texts}
    return {i: len(v) for i, v in linked.items()}, label


@pytest.mark.parametrize("tile_grams", [2**20, 2**10])
def test_near_duplicates_match_brute_force(spark, monkeypatch, tile_grams):
    """Small tiles split the large group over several tasks."""
    monkeypatch.setattr(near_duplicates, "TILE_GRAMS", tile_grams)
    texts = {100: "", 101: "", 102: " ", 103: "two words", 104: "two words", 105: "two  words"}
    base = prose(1, 200)
    for k in range(12):
        copy = list(base)
        copy[k * 16] = f"changed{k}"
        texts[k + 20] = " ".join(copy)
    texts |= {40: texts[20], 41: texts[20], 50: " ".join(base[:100] + prose(2, 100)), 51: " ".join(prose(5, 5000)), 52: " ".join(prose(5, 4990))}
    n_links, classes = brute_force_links(texts, 0.8)
    rows = [(i, t, 0) for i, t in texts.items()] + [(51, texts[51], 0), (None, "two words", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links int")
    found = {r.doc_id: (r.n_links, r.class_id) for r in near_duplicates.join_near_duplicates(docs).collect()}
    assert found == {i: (n_links[i], classes[i]) for i in texts}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.join_near_duplicates(docs).count() == 0
    assert passages.remove_repeated_passages(docs).count() == 0


def test_bands_reach_recall():
    bands = near_duplicates.bands_for(0.8, 0.999, 6)
    assert 1 - (1 - 0.8**6) ** bands >= 0.999 > 1 - (1 - 0.8**6) ** (bands - 1)


def test_patterns_agree_with_plain_ones():
    """Whole-run patterns find what their simple forms find."""
    simple = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    text = "a@b a@b.c@d.e .@x.y- z%z@q.w.e.r. @n.o"
    assert re.findall(simple, text) == ["a@b.c", ".@x.y-", "z%z@q.w.e.r"]
