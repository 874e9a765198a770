"""Find and mask personal data in texts with Spark SQL functions only.

Regular expressions propose spans, validators confirm them (Luhn for cards, mod-97
for IBANs, value ranges for addresses), and context words nearby raise the score of
the kinds that a pattern alone cannot settle.

Every pattern starts only where a run of its characters starts and takes the run
whole (possessive), so long runs of junk cost linear time and no deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPT_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def _luhn(digits: Column) -> Column:
    """True where the digit string's Luhn sum is a multiple of ten."""
    n = F.length(digits)
    total = F.aggregate(
        F.sequence(F.lit(1), n),
        F.lit(0),
        lambda acc, i: acc
        + F.when((n - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
            (F.substring(digits, i, F.lit(1)).cast("int") * 2 / 10).cast("int")
            + F.substring(digits, i, F.lit(1)).cast("int") * 2 % 10
        ),
    )
    return total % 10 == 0


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    return F.length(digits).between(16, 19) & _luhn(digits)


def _is_address(value: Column) -> Column:
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])?"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_iban(value: Column) -> Column:
    """Mod-97 check: the first four characters moved to the end, letters read as 10 to 35."""
    packed = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(packed, 5, 34), F.substring(packed, 1, 4))
    code = lambda i: F.ascii(F.substring(moved, i, F.lit(1)))
    rest = F.aggregate(
        F.sequence(F.lit(1), F.length(moved)),
        F.lit(0),
        lambda acc, i: F.when(code(i) >= 65, (acc * 100 + code(i) - 55) % 97).otherwise((acc * 10 + code(i) - 48) % 97),
    )
    return F.length(packed).between(15, 34) & (rest == 1)


def _always(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it looks, how it is confirmed, what stands near it."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    present: Callable[[Column], Column]


_PHONE_RUN = " ().0-9-"

#: Countries by the length of their IBANs. So a word in capitals after one is not taken for its last group.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Groups of four up to the country's length; other countries' IBANs end where the groups do."""
    known = [
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{(n - 4) // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
        for n, countries in IBAN_LENGTHS.items()
    ]
    others = rf"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}+(?: ?[A-Z0-9]{{1,3}})?+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{'|'.join([*known, others])})(?![A-Za-z0-9])"


#: These kinds are kept wherever they are confirmed.
BASE_KINDS = (
    Kind(
        "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always, 0.9, "e-?mail|contact|write|mailto", lambda t: t.contains("@"),
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_address, 0.6, "ip|address|host|server|login", lambda t: t.rlike(r"[0-9]\.[0-9]"),
    ),
    Kind(
        "card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        _is_card, 0.8, "card|visa|credit|debit|pay", lambda t: t.rlike("[0-9][ -]?[0-9]"),
    ),
    Kind(
        "phone",
        rf"\+(?=[0-9](?:[ ().-]*+[0-9]){{7,14}}+[ ().-]*+(?![{_PHONE_RUN}]))[{_PHONE_RUN}]*[0-9]",
        _always, 0.8, "phone|tel|call|mobile|fax", lambda t: t.contains("+"),
    ),
)

#: These count only with a passed check sum or a context word nearby.
CONTEXT_KINDS = (
    Kind(
        "iban", _iban_pattern(),
        _is_iban, 0.9, "iban|bank|account", lambda t: t.rlike("[A-Z]{2}[0-9]{2}"),
    ),
    Kind(
        "national_id", r"(?<![0-9.+-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        _always, 0.2, "ssn|social security|tax id", lambda t: t.rlike("[0-9]-[0-9]"),
    ),
)

KINDS = BASE_KINDS + CONTEXT_KINDS


#: Values whose places are counted together, and characters in a piece of text that context is read from.
_GROUP, _PIECE = 256, 1024


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value once and not for every element of the arrays that use it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _pieces(text: Column) -> Column:
    """The text in pieces of ``_PIECE`` characters: finding a place in a long text takes a pass over it."""
    return F.split(text, rf"(?s)(?<=\G.{{{_PIECE}}})", -1)


def _part(pieces: Column, begin: Column, length: Column) -> Column:
    """``length`` characters from ``begin`` on, counted from 0, of a text in pieces."""
    first = F.floor(begin / _PIECE).cast("int")
    near = F.array_join(F.slice(pieces, first + 1, F.floor(length / _PIECE).cast("int") + 2), "")
    return F.substring(near, begin - first * _PIECE + 1, length)


def _confirmed(kind: Kind, text: Column, found: Column) -> Column:
    """Spans of the found values that pass the kind's check, with their scores.

    Cutting the text at the same pattern gives the gaps before each value, and so
    its place, counted in code points.
    """
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    numbers = F.sequence(F.lit(0), F.floor(F.size(found) / _GROUP).cast("int"))
    groups = _once(pairs, lambda all_pairs: F.transform(numbers, lambda i: F.slice(all_pairs, i * _GROUP + 1, _GROUP)))
    spans_type = "array<struct<start:int,end:int,value:string>>"

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value")))

    # Places are counted within groups of values first: growing one long list would copy it for every value.
    in_group = lambda group: F.aggregate(
        group, F.struct(F.lit(0).alias("at"), F.array().cast(spans_type).alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"), x["value"].alias("value"),
            )))).alias("spans"),
        ),
    )
    placed = F.flatten(F.aggregate(
        F.transform(groups, in_group), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans_type}>").alias("spans")),
        lambda acc, g: F.struct(
            (acc["at"] + g["at"]).alias("at"), F.concat(acc["spans"], F.array(moved(g["spans"], acc["at"]))).alias("spans")),
        lambda acc: acc["spans"],
    ))
    def scored(pieces: Column, span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        around = F.concat_ws(" ", _part(pieces, begin, span["start"] - begin), _part(pieces, span["end"], F.lit(CONTEXT_CHARS)))
        near = around.rlike(rf"(?i)\b(?:{kind.context})")
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0)))
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    kept = F.filter(placed, lambda s: kind.confirm(s["value"]))
    return _once(_pieces(text), lambda pieces: F.transform(kept, lambda span: scored(pieces, span)))


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "pii_spans") -> DataFrame:
    """Add ``spans_col``: every confirmed span with kind, start, end (exclusive) and score.

    Spans are ordered by kind as listed in ``KINDS``, then by start; offsets count
    code points. A NULL or empty text has no spans. Rows, repeated ones too, are
    handled one by one, and all other columns are kept; a column already named
    ``spans_col`` is replaced. There is no shuffle and no Python in the plan.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"_{spans_col}_{k.name}" for k in KINDS]
    nothing = F.array().cast("array<string>")
    found = docs.withColumns({
        n: F.when(k.present(text), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(nothing)
        for n, k in zip(names, KINDS)
    })
    none = F.array().cast(SPAN_TYPE)
    spans = found.withColumns({
        n: F.when(F.size(n) > 0, _confirmed(k, text, F.col(n))).otherwise(none).cast(SPAN_TYPE)
        for n, k in zip(names, KINDS)
    })
    base = F.concat(*names[: len(BASE_KINDS)])
    added = F.filter(
        F.concat(*names[len(BASE_KINDS):]),
        lambda s: (s["score"] >= ACCEPT_SCORE) & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    return spans.withColumn(spans_col, F.concat(base, added)).drop(*names)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans are masked once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(pieces: Column, acc: Column, s: Column) -> Column:
        kept = F.array(_part(pieces, acc["at"], s["start"] - acc["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["parts"], kept)).otherwise(acc["parts"]).alias("parts"),
        )

    def add_group(pieces: Column, acc: Column, group: Column) -> Column:
        added = F.aggregate(group, F.struct(acc["at"].alias("at"), F.array().cast("array<string>").alias("parts")), lambda a, s: add(pieces, a, s))
        return _once(added, lambda g: F.struct(g["at"].alias("at"), F.concat(acc["parts"], F.array(F.array_join(g["parts"], ""))).alias("parts")))

    numbers = F.sequence(F.lit(0), F.floor(F.size(spans) / _GROUP).cast("int"))
    groups = _once(ordered, lambda all_spans: F.transform(numbers, lambda i: F.slice(all_spans, i * _GROUP + 1, _GROUP)))
    masked = _once(_pieces(text), lambda pieces: F.aggregate(
        groups, start, lambda acc, group: add_group(pieces, acc, group),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))),
    ))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` masked; a NULL text stays NULL."""
    spans = max(docs.columns, key=len) + "_spans"  # a name that no column has
    found = find_personal_data(docs, text_col, spans)
    return found.withColumn(text_col, mask_spans(F.col(text_col), F.col(spans))).select(*docs.columns)


def mask_documents(docs: DataFrame) -> DataFrame:
    """Documents (text, n_chars) with personal data masked and ``n_chars`` counted anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
