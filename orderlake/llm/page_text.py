"""Extract the main text of web pages by labelling every block with a recurrent network.

A small bidirectional LSTM reads a page's blocks in order, each as hashed names of the
elements around it and hashed words, and decides about every block knowing the whole
page: the same paragraph counts in an article and not among reader comments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.html_blocks import WORD, Block, leaf_blocks
from orderlake.llm.sample_pages import MARK, sample_pages
from orderlake.session import ship_package

PATH_DIMS, WORD_DIMS, SHAPE_DIMS = 384, 64, 5
DIMS = PATH_DIMS + WORD_DIMS + SHAPE_DIMS
HIDDEN = 16
#: Pages read together, and blocks turned into vectors at once.
_PAGES, _BLOCKS = 64, 4096


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: names around it, its words, and its length, links and punctuation."""
    x = np.zeros((len(blocks), DIMS), np.float32)
    for row, block in zip(x, blocks):
        for name in (*block.path, f"in {block.parent}"):
            row[zlib.crc32(name.encode()) % PATH_DIMS] = 1
        words = WORD.findall(block.text.lower())
        hashed = np.array([zlib.crc32(w.encode()) % WORD_DIMS for w in words], np.int64)
        counts = np.bincount(hashed, minlength=WORD_DIMS)
        row[PATH_DIMS : PATH_DIMS + WORD_DIMS] = counts / max(1.0, np.sqrt((counts**2).sum()))
        row[-SHAPE_DIMS:] = (
            np.log1p(min(100, len(words))) / 3, min(1.0, block.link_chars / len(block.text)), block.text[-1] in ".!?…", "©" in block.text, 1
        )
    return x


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


@dataclass
class Direction:
    """An LSTM that reads sequences from their first block to their last."""

    into: np.ndarray
    back: np.ndarray

    def read(self, x: np.ndarray, keep: bool = False):
        """States after each step of (steps, pages, 4 * hidden) projected inputs, and what training needs."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, trail = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t, step in enumerate(x):
            z = step + h @ self.back
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            earlier, before, c = c, h, f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            if keep:
                trail.append((i, f, o, g, earlier, before, squashed))
        return states, trail

    def gradients(self, trail: list, d_states: np.ndarray):
        """Gradients of the projected inputs and of ``back``, from those of the states."""
        dx, d_back = np.empty((*d_states.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(self.back)
        dh = dc = np.zeros(d_states.shape[1:], np.float32)
        for t in range(len(trail) - 1, -1, -1):
            i, f, o, g, earlier, before, squashed = trail[t]
            dh = dh + d_states[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate(
                [dc * g * i * (1 - i), dc * earlier * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            dx[t], d_back = dz, d_back + before.T @ dz
            dh, dc = dz @ self.back.T, dc * f
        return dx, d_back


def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's blocks in reverse order; the padding behind them stays behind them."""
    steps = np.arange(len(x))[:, None]
    order = np.where(steps < lengths, lengths - 1 - steps, steps)
    return np.take_along_axis(x, order[:, :, None], axis=0)


class BlockLabeller:
    """Bidirectional LSTM with one output per block: how likely it belongs to the main text."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        start = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.ways = [Direction(start(DIMS, 4 * HIDDEN), start(HIDDEN, 4 * HIDDEN)) for _ in range(2)]
        self.out = start(2 * HIDDEN + 1)

    def _states(self, pages: list[np.ndarray], keep: bool = False):
        """(steps, pages, 2 * hidden) states of padded pages, with what training needs."""
        lengths = np.array([len(p) for p in pages])
        both, trails = [], []
        for turned, way in enumerate(self.ways):
            x = np.zeros((lengths.max(), len(pages), 4 * HIDDEN), np.float32)
            for n, page in enumerate(pages):
                x[: len(page), n] = page[:, turned * 4 * HIDDEN : (turned + 1) * 4 * HIDDEN]
            states, trail = way.read(_turned(x, lengths) if turned else x, keep)
            both.append(_turned(states, lengths) if turned else states)
            trails.append(trail)
        return np.concatenate(both, axis=2), trails, lengths

    def project(self, x: np.ndarray) -> np.ndarray:
        """Input of both directions, which is all that is kept of a block's vector."""
        return np.concatenate([x @ way.into for way in self.ways], axis=1)

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probabilities for the projected blocks of each page."""
        states, _, lengths = self._states(pages)
        found = _sigmoid(states @ self.out[:-1] + self.out[-1])
        return [found[:n, k] for k, n in enumerate(lengths)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int, rate: float = 0.01) -> None:
        """Fit to labelled pages with Adam on the mean log loss of their blocks."""
        weights = [self.out, *[w for way in self.ways for w in (way.into, way.back)]]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        by_length = sorted(range(len(pages)), key=lambda n: len(pages[n]))
        groups = [by_length[k : k + 32] for k in range(0, len(pages), 32)]
        rng, step = np.random.default_rng(1), 0
        for _ in range(epochs):
            for group in rng.permutation(len(groups)):
                chosen = [pages[n] for n in groups[group]]
                states, trails, lengths = self._states([self.project(p) for p in chosen], keep=True)
                error = _sigmoid(states @ self.out[:-1] + self.out[-1])
                for k, n in enumerate(groups[group]):
                    error[: lengths[k], k] -= labels[n]
                    error[lengths[k] :, k] = 0
                error /= lengths.sum()
                grads = [np.append(np.einsum("tbh,tb->h", states, error), error.sum())]
                for turned, (way, trail) in enumerate(zip(self.ways, trails)):
                    d_states = error[:, :, None] * self.out[turned * HIDDEN : (turned + 1) * HIDDEN]
                    dx, d_back = way.gradients(trail, _turned(d_states, lengths) if turned else d_states)
                    dx = _turned(dx, lengths) if turned else dx
                    grads += [sum(p.T @ dx[: len(p), k] for k, p in enumerate(chosen)), d_back]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 900, epochs: int = 14) -> BlockLabeller:
    """A labeller trained on invented pages; the same one each time."""
    vectors, labels = [], []
    for page in sample_pages(pages):
        blocks = leaf_blocks(page)
        labels.append(np.array([MARK in b.text for b in blocks], np.float32))
        for block in blocks:
            block.text = block.text.replace(MARK, "")
        vectors.append(block_vectors(blocks))
    labeller = BlockLabeller()
    labeller.train(vectors, labels, epochs)
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """Main text of each page: its blocks that the labeller accepts, one to a line."""
    texts = [""] * len(pages)
    cut = sorted(((n, blocks) for n, page in enumerate(pages) if (blocks := leaf_blocks(page))), key=lambda found: len(found[1]))
    for start in range(0, len(cut), _PAGES):
        group = cut[start : start + _PAGES]
        read = [
            np.concatenate([labeller.project(block_vectors(blocks[k : k + _BLOCKS])) for k in range(0, len(blocks), _BLOCKS)])
            for _, blocks in group
        ]
        for (n, blocks), scores in zip(group, labeller.scores(read)):
            texts[n] = "\n".join(b.text for b, score in zip(blocks, scores) if score >= 0.5)
    return texts


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the main text of each page, in place of ``html_col``.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments and
    everything invisible are left out. NULL, empty and textless pages give an empty text;
    every row keeps its other columns, and a column named like ``text_col`` is replaced.
    """
    ship_package()
    labeller = trained_labeller()
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4 * _PAGES):
                part = batch.slice(start, 4 * _PAGES)
                texts = pa.array(main_texts(part.column(len(kept)).to_pylist(), labeller), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*kept, text_col])

    schema = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in kept)
    source = pages.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(html_col, F.lit("")).alias(html_col))
    return source.mapInArrow(extract, f"{schema}`{text_col}` string")
