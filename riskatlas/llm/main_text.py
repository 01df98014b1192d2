"""Main text of web pages by a bidirectional LSTM over the page's blocks.

Each block is a vector of its tag path and its words, both hashed, with its
length and share of link text.  One LSTM reads the blocks forwards and one
backwards, so each block is judged by the whole page around it.  Both are plain
numpy and are trained on random layouts.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.batches import in_small_batches
from riskatlas.llm.html_blocks import Block, text_blocks
from riskatlas.llm.page_layouts import random_layout

PATH_SLOTS, WORD_SLOTS, HIDDEN = 192, 64, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + 3
TRAIN_STEPS, TRAIN_PAGES, RATE = 250, 16, 0.01
BATCH_BLOCKS = 20_000

Params = dict[str, np.ndarray]


@lru_cache(maxsize=20_000)
def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    found = np.zeros(PATH_SLOTS, np.float32)
    for name in path:
        found[zlib.crc32(name.encode()) % PATH_SLOTS] = 1
    return found


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """Input vectors (block, INPUTS) of one page."""
    found = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (text, path, link_chars) in zip(found, blocks):
        words = text.encode().lower().split()
        slots = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_SLOTS
        row[:PATH_SLOTS] = _path_slots(path)
        row[PATH_SLOTS:-3] = np.bincount(slots, minlength=WORD_SLOTS) / max(len(words), 1)
        row[-3:] = np.log1p(len(words)) / 4, link_chars / max(len(text), 1), 1
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, mask: np.ndarray, w_in: np.ndarray, w_state: np.ndarray,
          keep: bool) -> tuple[np.ndarray, list]:
    """States (time, page, HIDDEN) over ``x`` (time, page, INPUTS); masked steps
    reset the state.  ``keep`` stores what the backward pass needs."""
    time, pages, _ = x.shape
    gates_in = (x.reshape(-1, x.shape[2]) @ w_in).reshape(time, pages, 4 * HIDDEN)
    h = c = np.zeros((pages, HIDDEN), np.float32)
    states, steps = np.empty((time, pages, HIDDEN), np.float32), []
    for t in range(time):
        z = gates_in[t] + h @ w_state
        gate = _sigmoid(z[:, :3 * HIDDEN])
        i, f, o = gate[:, :HIDDEN], gate[:, HIDDEN:2 * HIDDEN], gate[:, 2 * HIDDEN:]
        new = np.tanh(z[:, 3 * HIDDEN:])
        before, before_h = c, h
        c = (f * c + i * new) * mask[t]
        squashed = np.tanh(c)
        h = o * squashed * mask[t]
        states[t] = h
        if keep:
            steps.append((i, f, o, new, before, before_h, squashed))
    return states, steps


def _lstm_gradients(x: np.ndarray, mask: np.ndarray, w_state: np.ndarray, steps: list,
                    d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the two weight matrices, back through time."""
    time, pages, inputs = x.shape
    d_gates = np.empty((time, pages, 4 * HIDDEN), np.float32)
    d_w_state = np.zeros_like(w_state)
    d_h = d_c = np.zeros((pages, HIDDEN), np.float32)
    for t in reversed(range(time)):
        i, f, o, new, before, before_h, squashed = steps[t]
        d_h = (d_h + d_states[t]) * mask[t]
        d_c = (d_c + d_h * o * (1 - squashed ** 2)) * mask[t]
        d_z = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f),
                              d_h * squashed * o * (1 - o), d_c * i * (1 - new ** 2)], axis=1)
        d_gates[t] = d_z
        d_w_state += before_h.T @ d_z
        d_h, d_c = d_z @ w_state.T, d_c * f
    return x.reshape(-1, inputs).T @ d_gates.reshape(-1, 4 * HIDDEN), d_w_state


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages), 1), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


def _read(x: np.ndarray, mask: np.ndarray, p: Params, keep: bool = False) -> tuple:
    ahead, steps_a = _lstm(x, mask, p["ahead_in"], p["ahead_state"], keep)
    back, steps_b = _lstm(x[::-1], mask[::-1], p["back_in"], p["back_state"], keep)
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both, (both @ p["out"] + p["bias"])[..., 0], steps_a, steps_b


@lru_cache(maxsize=1)
def train_block_labeller(seed: int = 5) -> Params:
    """Weights learnt from random layouts; the same for the same seed."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    params = {f"{d}_{k}": draw(n, 4 * HIDDEN) for d in ("ahead", "back") for k, n in (("in", INPUTS), ("state", HIDDEN))}
    params |= {"out": draw(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in params.items()} for _ in range(2))
    for step in range(1, TRAIN_STEPS + 1):
        layouts = [random_layout(rng) for _ in range(TRAIN_PAGES)]
        x, mask = _padded([block_vectors([b for b, _ in page]) for page in layouts])
        wanted = np.zeros(mask.shape[:2], np.float32)
        for k, page in enumerate(layouts):
            wanted[:len(page), k] = [label for _, label in page]
        both, logits, steps_a, steps_b = _read(x, mask, params, keep=True)
        error = ((_sigmoid(logits) - wanted) * mask[..., 0] / mask.sum())[..., None]
        d_both = error @ params["out"].T
        gradients = {"out": both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1), "bias": error.sum((0, 1))}
        gradients["ahead_in"], gradients["ahead_state"] = _lstm_gradients(
            x, mask, params["ahead_state"], steps_a, d_both[..., :HIDDEN])
        gradients["back_in"], gradients["back_state"] = _lstm_gradients(
            x[::-1], mask[::-1], params["back_state"], steps_b, d_both[::-1, :, HIDDEN:])
        rate = RATE * (1 - step / (TRAIN_STEPS + 1))
        for k, g in gradients.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            params[k] = params[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return params


def label_blocks(pages: list[list[Block]], params: Params) -> list[np.ndarray]:
    """For each page, whether each of its blocks is main text."""
    labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: len(pages[k]))
    while order:
        # Pages of like length share a batch of bounded size; a longer page is alone in one.
        batch = order[-max(1, BATCH_BLOCKS // len(pages[order[-1]])):]
        del order[-len(batch):]
        x, mask = _padded([block_vectors(pages[k]) for k in batch])
        logits = _read(x, mask, params)[1]
        for column, k in enumerate(batch):
            labels[k] = logits[:len(pages[k]), column] > 0
    return labels


def with_main_text(pages: DataFrame, html: str = "html", name: str = "main_text") -> DataFrame:
    """Add the main text of each whole page: its main blocks in page order,
    joined by single spaces; an empty string if there are none."""
    params = train_block_labeller()

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        blocks = [text_blocks(source) for source in sources]
        return pd.Series([" ".join(b.text for b, main in zip(page, labels) if main)
                          for page, labels in zip(blocks, label_blocks(blocks, params))], dtype=object)

    return in_small_batches(pages).withColumn(name, extract(F.col(html)))
