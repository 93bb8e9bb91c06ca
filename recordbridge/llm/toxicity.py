"""Toxic texts found by non-negative positive-unlabelled learning.

Only confirmed toxic texts and ordinary unlabelled text are needed. The
unlabelled part holds some toxic texts too; with their share (the class prior)
the risk of a classifier on the clean texts can be estimated as the risk on the
unlabelled ones less the prior times the risk on the toxic ones. That estimate is
kept from going below zero, which would reward overfitting.

A text is described by how its words begin: their first three to eight bytes,
A-Z read as a-z. So inflected and compound words share features. Scripts that put no spaces between words, such as
Chinese, Japanese and Thai, write three bytes for a character; there, a beginning is taken from every character on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordbridge.llm.text import text_blocks, word_bounds

#: Lengths of the word beginnings, in bytes.
BEGINNINGS = range(3, 9)
#: A beginning counts as often as it occurs, up to this; one chance match weighs less than several.
MOST = 3
#: Most confirmed toxic and most unlabelled texts that the classifier learns from.
TRAIN_TOXIC = 2500
TRAIN_UNLABELLED = 4000
#: Longer texts are left out of the training sample (never out of scoring), which bounds the driver's memory.
TRAIN_CHARS = 50_000

#: Penalty on each unit of weight; it leaves only features that pay for themselves.
SPARSITY = 2e-4

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_OTHER = np.ones(256, bool)  # bytes outside words: ASCII other than letters
_OTHER[65:91] = _OTHER[97:123] = _OTHER[128:] = False
_SLOTS = 1 << 22


def beginnings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All word beginnings of a block of texts, each as one number, and where each word starts."""
    starts, ends, _ = word_bounds(data, offsets, _OTHER)
    inner = np.flatnonzero((data[1:] >= 0xE0) & (data[:-1] >= 0x80)) + 1
    word = np.searchsorted(starts, inner, "right") - 1
    inner, word = (x[starts[word] != inner] for x in (inner, word))
    size = np.concatenate([ends - starts, ends[word] - inner])
    starts = np.concatenate([starts, inner])
    folded = _FOLD[np.concatenate([data, np.zeros(8, np.uint8)])]
    whole = np.zeros(len(starts), np.uint64)
    for k in range(8):
        whole = (whole << np.uint64(8)) | folded[starts + k]
    values, at = [], []
    for n in BEGINNINGS:
        long = size >= n
        values.append(whole[long] >> np.uint64(64 - 8 * n))
        at.append(starts[long])
    return np.concatenate(values), np.concatenate(at)


def _slot(x: np.ndarray) -> np.ndarray:
    return ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)


@dataclass
class BeginningsModel:
    features: np.ndarray  # sorted word beginnings
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.marked = np.zeros(_SLOTS, bool)
        self.marked[_slot(self.features)] = True

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of a block of texts: text, feature, and how often, counted up to MOST."""
        found, start = beginnings(data, offsets)
        hit = np.flatnonzero(self.marked[_slot(found)])
        feature = np.searchsorted(self.features, found[hit])
        feature[feature == len(self.features)] = 0
        true = self.features[feature] == found[hit] if len(self.features) else np.zeros(0, bool)
        text = np.searchsorted(offsets, start[hit][true], "right") - 1
        pairs, often = np.unique(text * len(self.features) + feature[true], return_counts=True)
        return *np.divmod(pairs, max(1, len(self.features))), np.minimum(often, MOST)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, feature, often = self.find(data, offsets)
        total = np.bincount(text, self.weights[feature] * often, len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn(toxic: list[bytes], unlabelled: list[bytes], prior: float, least: int = 5, steps: int = 400, rate: float = 0.05) -> BeginningsModel:
    """Fit the classifier by full-batch Adam on the non-negative risk.

    Features are the beginnings found in at least ``least`` toxic texts and a
    fiftieth of them, at least three times as often per text there as in unlabelled
    ones, and too often for chance (five standard deviations). They can only raise a
    score. The rest of a text does not move it, however long it is.
    """
    distinct = lambda text: np.unique(beginnings(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0])
    common, n = np.unique(np.concatenate([distinct(t) for t in toxic]), return_counts=True)
    often = n >= max(least, len(toxic) / 50)
    common, n = common[often], n[often]
    there = np.zeros(len(common))
    for text in unlabelled:
        there += np.isin(common, distinct(text), assume_unique=True)
    usual = (there + 0.5) / len(unlabelled) * len(toxic)
    keep = (n >= min(3, 0.5 / prior) * usual) & (n - usual >= 5 * np.sqrt(usual + 0.5))
    model = BeginningsModel(common[keep], np.zeros(int(keep.sum())), float(np.log(prior / (1 - prior))))

    sides = []
    for texts in (toxic, unlabelled):
        sizes = np.cumsum([0, *map(len, texts)])
        sides.append((*model.find(np.frombuffer(b"".join(texts), np.uint8), sizes), len(texts)))
    values = np.append(model.weights, model.bias)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        chance = [1 / (1 + np.exp(-np.clip(np.bincount(t, values[f] * n, size) + values[-1], -30, 30))) for t, f, n, size in sides]
        slope = lambda side, by_text: np.append(np.bincount(side[1], by_text[side[0]] * side[2], len(values) - 1), by_text.sum()) / side[3]
        clean = -np.log1p(-np.minimum(chance[1], 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(chance[0], 1 - 1e-12)).mean()
        change = slope(sides[1], chance[1]) - prior * slope(sides[0], chance[0])
        if clean >= 0:
            change += prior * slope(sides[0], chance[0] - 1)
        else:  # the estimate fell below zero: step back instead of fitting further
            change = -change
        change[:-1] += SPARSITY
        first, second = 0.9 * first + 0.1 * change, 0.99 * second + 0.01 * change**2
        values = values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        values[:-1] = np.maximum(values[:-1], 0)
    return BeginningsModel(model.features, values[:-1], float(values[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic: int = TRAIN_TOXIC, unlabelled: int = TRAIN_UNLABELLED, max_chars: int = TRAIN_CHARS) -> BeginningsModel | float:
    """Learn from the documents that ``labels (doc_id, label)`` confirms as toxic (1) and from unlabelled ``docs``.

    The class prior is the share of label 1 among the labels; apart from that,
    label 0 is not used. Both samples are the first documents in hash order.
    Without any toxic or any other text the result is the prior (0 without labels).
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    prior = known.agg(F.avg("label")).first()[0] or 0.0
    texts = docs.select("doc_id", "text").where((F.length("text") <= max_chars) & (F.length("text") > 0))
    chosen = known.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxic)
    confirmed = texts.join(F.broadcast(chosen), "doc_id").select("text").collect()
    # Choose by id first: ordering the texts themselves would send a full sample from every task.
    drawn = texts.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled)
    others = texts.join(F.broadcast(drawn), "doc_id").select("text").collect()
    if not confirmed or not others or prior >= 1:
        return float(prior)
    return learn(sorted(r.text.encode() for r in confirmed), sorted(r.text.encode() for r in others), prior)


def toxicity_score(text: Column, model: BeginningsModel | float) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if not isinstance(model, BeginningsModel):
            return pa.array([float(model)] * len(column), pa.float64())
        parts = [model.score(data, offsets) for _, _, data, offsets in text_blocks(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
