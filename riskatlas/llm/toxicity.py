"""Toxicity classifier learnt from confirmed toxic and unlabelled texts.

Few texts are ever confirmed as toxic, and the rest are unlabelled rather than
clean.  The risk of a classifier on clean texts is therefore estimated as its
risk on unlabelled ones less the toxic share of it, and is never let below zero,
which keeps a flexible model from fitting the confirmed examples alone
(non-negative positive-unlabelled learning).

A text is the set of its words, A-Z lower-cased and freed of ASCII punctuation.
The model is linear with a weight for each word, most of them exactly zero.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.batches import in_small_batches

# Bounds of the training sample, in documents.
MAX_TOXIC, MAX_UNLABELLED = 6_000, 12_000
MIN_TOXIC_DOCS_OF_WORD = 4
ROUNDS, STEP = 200, 0.2
# Penalties on weights, compared by cross-validation within the sample.
SPARSITIES, FOLDS = (4e-5, 4e-4, 1e-3), 3

TO_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def word_hashes(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct words of a whole text."""
    words = set((text or "").encode().lower().translate(TO_SPACES).split())
    return np.unique(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)))


@dataclass(frozen=True)
class WordModel:
    """Sorted word hashes with their weights, and the score of no known word."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, hashes: np.ndarray) -> float:
        """Log-odds that a text of these words is toxic."""
        total = self.bias
        if len(self.words) and len(hashes):
            at = np.searchsorted(hashes, self.words)
            at[at == len(hashes)] = 0
            total += float(self.weights[hashes[at] == self.words].sum())
        return total

    def score(self, hashes: np.ndarray) -> float:
        """Probability (0 to 1) that a text of these words is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(hashes), -50, 50))))


def _risk(model: WordModel, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> float:
    """Non-negative risk of a model on texts it was not fitted to."""
    odds = [np.array([model.margin(t) for t in texts]) for texts in (toxic, unlabelled)]
    as_clean = [np.logaddexp(0, m).mean() for m in odds]
    return prior * np.logaddexp(0, -odds[0]).mean() + max(0.0, as_clean[1] - prior * as_clean[0])


def fit_word_model(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> WordModel:
    """The model with the penalty that does best in cross-validation.

    ``prior`` is the share of toxic texts among all.  Without toxic examples
    every text scores near zero."""
    if min(len(toxic), len(unlabelled)) < FOLDS:
        return _fit(toxic, unlabelled, prior, SPARSITIES[0])
    split = lambda texts, k: ([t for i, t in enumerate(texts) if i % FOLDS != k], texts[k::FOLDS])
    risks = np.zeros(len(SPARSITIES))
    for k in range(FOLDS):
        (fit_toxic, new_toxic), (fit_others, new_others) = split(toxic, k), split(unlabelled, k)
        risks += [_risk(_fit(fit_toxic, fit_others, prior, s), new_toxic, new_others, prior) for s in SPARSITIES]
    return _fit(toxic, unlabelled, prior, SPARSITIES[int(np.argmin(risks))])


class _Sums:
    """Sums of values by the group of each, for groups 0 to ``n`` - 1 in ascending order."""

    def __init__(self, groups: np.ndarray, n: int):
        self.starts = np.flatnonzero(np.diff(groups, prepend=-1))
        self.present, self.n = groups[self.starts], n

    def __call__(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros(self.n)
        if len(values):
            total[self.present] = np.add.reduceat(values, self.starts)
        return total


class _WordsOfTexts:
    """Which of the sorted ``words`` each text holds, by text and by word."""

    def __init__(self, texts: list[np.ndarray], words: np.ndarray):
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        flat = np.concatenate(texts)
        at = np.searchsorted(words, flat)
        known = np.append(words, 0)[at] == flat
        known &= at < len(words)
        text, self.word = text[known], at[known]
        by_word = np.argsort(self.word, kind="stable")
        self.text = text[by_word]
        self.per_text = _Sums(text, len(texts))
        self.per_word = _Sums(self.word[by_word], len(words))

    def margins(self, params: np.ndarray) -> np.ndarray:
        """Log-odds of each text; the last parameter is the bias."""
        return self.per_text(params[self.word]) + params[-1]

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        """Mean gradient of the parameters, given the slope of each text's loss."""
        return np.append(self.per_word(slopes[self.text]), slopes.sum()) / self.per_text.n


def _fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, sparsity: float) -> WordModel:
    """Fit weights by proximal gradient steps on the non-negative risk with the
    logistic loss."""
    nothing = np.array([], np.uint32)
    if not toxic or not unlabelled:
        return WordModel(nothing, np.array([]), -10.0)
    words, counts = np.unique(np.concatenate(toxic), return_counts=True)
    words = words[counts >= MIN_TOXIC_DOCS_OF_WORD]

    groups = [_WordsOfTexts(texts, words) for texts in (toxic, unlabelled)]
    # Adam moments; the bias is the last parameter.
    params = np.zeros(len(words) + 1)
    params[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(params), np.zeros_like(params)
    toxic_slope = -prior * groups[0].gradient(np.ones(len(toxic)))

    for step in range(1, ROUNDS + 1):
        margins = [group.margins(params) for group in groups]
        # The chance that a text is toxic is the slope of its loss as a clean one.
        slopes = [1 / (1 + np.exp(-np.clip(m, -50, 50))) for m in margins]
        loss_as_clean = [np.logaddexp(0, m).mean() for m in margins]
        slope = groups[1].gradient(slopes[1])
        if loss_as_clean[1] >= prior * loss_as_clean[0]:
            # The toxic texts' slopes as toxic and as clean ones differ by one.
            slope += toxic_slope
        else:
            slope = prior * groups[0].gradient(slopes[0]) - slope
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        rate = STEP / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-4)
        params -= rate * first / (1 - 0.9 ** step)
        params[:-1] = np.sign(params[:-1]) * np.maximum(np.abs(params[:-1]) - rate[:-1] * sparsity, 0)
    used = params[:-1] != 0
    return WordModel(words[used], params[:-1][used], float(params[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, may_train: Column | None = None,
                         key: str = "doc_id", text: str = "text") -> WordModel:
    """Learn from the documents that ``labels`` confirms as toxic (``toxic`` is
    1) and from unlabelled ones.

    At most MAX_TOXIC and MAX_UNLABELLED documents are drawn, by a hash of their
    key.  Only keys for which the column ``may_train`` is true are used, also for
    the toxic share, which is taken over all labels.  Null labels are ignored.
    """
    may_train = F.lit(True) if may_train is None else may_train
    usable = labels.where(may_train & F.col("toxic").isNotNull() & F.col(key).isNotNull())
    share = usable.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    draw = lambda keys, n: keys.select(key).distinct().orderBy(F.xxhash64(key), key).limit(n)
    hashed = F.pandas_udf(lambda texts: pd.Series([word_hashes(t).tobytes() for t in texts]), "binary")

    def examples(keys: DataFrame) -> list[np.ndarray]:
        rows = docs.select(key, text).join(F.broadcast(keys), key).dropDuplicates([key])
        return [np.frombuffer(r[0], np.uint32) for r in
                rows.select(hashed(F.col(text)).alias("h"), key).orderBy(key).select("h").toLocalIterator()]

    toxic = examples(draw(usable.where("toxic = 1"), MAX_TOXIC))
    unlabelled = examples(draw(docs.where(may_train & F.col(key).isNotNull()), MAX_UNLABELLED))
    return fit_word_model(toxic, unlabelled, min(max(share, 0.001), 0.9))


def with_toxicity(docs: DataFrame, model: WordModel, text: str = "text",
                  name: str = "toxicity") -> DataFrame:
    """Add the toxicity score (0 to 1) of column ``text``; an empty or null text
    has the score of a text without known words."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(word_hashes(t)) for t in texts], dtype="float64")

    return in_small_batches(docs).withColumn(name, score(F.col(text)))
