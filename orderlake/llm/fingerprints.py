"""Fingerprint documents as Merkle trees, with Spark SQL functions only.

Leaves are short runs of words that end where the text itself says so, their parents are paragraphs (lines),
groups of paragraphs form sections, and the root covers the whole text. Equal roots mean equal texts;
differing branches lead to the edited paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The separators stay with the unit before them, so the tree covers every character.
PARAGRAPH_BREAK = r"(?<=\n)"
#: A leaf of 12 characters or more ends after the next sentence end or word whose last character is one of a few, or
#: after 64 characters. The text decides, not the distance from its start, so an edit changes only the leaves around it.
LEAF = r"(?s).{12,62}?[.!?;|a-f0-3] |.{1,64}"
PARAGRAPHS_PER_SECTION = 8
LEAF_DIGITS = 8


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def merkle_tree(text: Column) -> Column:
    """Struct of ``root``, ``sections``, ``paragraphs`` and ``leaves`` digests of a text.

    A NULL text counts as empty, which has one empty paragraph. Long texts have
    more nodes, none is skipped.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), PARAGRAPH_BREAK),
        lambda p: F.transform(F.regexp_extract_all(p, F.lit(LEAF), F.lit(0)), lambda s: F.sha2(s, 256)),
    )
    with_nodes = F.transform(paragraphs, lambda leaves: F.struct(_node(leaves).alias("node"), leaves.alias("leaves")))
    leaves = lambda t: F.transform(F.flatten(t["leaves"]), lambda d: F.substring(d, 1, LEAF_DIGITS))
    sections = lambda nodes: F.transform(
        F.sequence(F.lit(1), F.size(nodes), F.lit(PARAGRAPHS_PER_SECTION)),
        lambda i: _node(F.slice(nodes, i, F.lit(PARAGRAPHS_PER_SECTION))),
    )
    # One-element arrays let each level be computed once and used by the next.
    once = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    return once(with_nodes, lambda t: once(sections(t["node"]), lambda s: F.struct(
        _node(s).alias("root"), s.alias("sections"), t["node"].alias("paragraphs"), leaves(t).alias("leaves")
    )))


def fingerprint(text: Column) -> Column:
    """The tree's root and shortened leaves as one string: ``root:leaf,leaf,...``."""
    tree = F.transform(F.array(merkle_tree(text)), lambda t: F.concat(t["root"], F.lit(":"), F.array_join(t["leaves"], ",")))
    return F.element_at(tree, 1)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of distinct leaves that both have (Dice).

    1.0 for equal fingerprints; NULL if either is NULL.
    """
    leaves = lambda f: F.array_distinct(F.split(F.substring_index(f, ":", -1), ","))
    both = F.transform(F.array(F.struct(leaves(left).alias("a"), leaves(right).alias("b"))), lambda x: (
        2.0 * F.size(F.array_intersect(x["a"], x["b"])) / (F.size(x["a"]) + F.size(x["b"]))
    ))
    return F.when(left == right, F.lit(1.0)).when(left.isNotNull() & right.isNotNull(), F.element_at(both, 1))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Positions (from 0) of the new tree's paragraphs that the old tree lacks; empty for equal roots."""
    places = F.transform(new["paragraphs"], lambda p, i: F.when(~F.array_contains(old["paragraphs"], p), i))
    return F.when(old["root"] == new["root"], F.array().cast("array<int>")).otherwise(F.filter(places, lambda i: i.isNotNull()))
