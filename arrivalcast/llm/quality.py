"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features are its own shape and that of the
lines around it, and a transition weight ties neighbouring labels together.
Forward-backward gives each line's probability of being good; their mean,
weighted by line length, is calibrated into the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcast.llm.textblocks import (
    lockstep,
    running_total,
    span_hashes,
    text_slices,
    word_spans,
)

SLICE_BYTES = 1 << 20
_SIGNS = np.zeros(256, bool)
_SIGNS[[*range(33, 44), *range(45, 46), 47, *range(58, 63), 64, *range(91, 97), *range(123, 127)]] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True


@dataclass(frozen=True)
class LineModel:
    """Weights of the random field, feature scaling and the document calibration."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    stay: float
    slope: float
    offset: float


def _line_features(data: np.ndarray, offsets: np.ndarray):
    """Shape of every line, its length and each text's first line.

    A text without a line break is one line, and so is an empty text.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = data == 10
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    cut[len(data)] = False
    starts = np.flatnonzero(cut)
    empty = np.flatnonzero(np.diff(offsets) == 0)
    starts = np.insert(starts, np.searchsorted(starts, offsets[empty]), offsets[empty])
    first = np.searchsorted(starts, offsets[:-1], side="left")
    first += np.arange(len(first)) - np.searchsorted(offsets[:-1], offsets[:-1], side="left")
    first = np.append(first, len(starts))
    ends = np.append(starts[1:], len(data))[:len(starts)]
    size = (ends - starts).astype(np.float64)
    word_start, word_end, _ = word_spans(data, offsets)
    words = span_hashes(data, word_start, word_end)
    lo, hi = np.searchsorted(word_start, starts), np.searchsorted(word_start, ends)
    count = np.maximum(hi - lo, 1)
    part = lambda flags: (lambda t: t[ends] - t[starts])(running_total(flags))
    of_words = lambda flags: (lambda t: t[hi] - t[lo])(running_total(flags))
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    short = word_end - word_start
    signs = part(_SIGNS[data])
    shape = np.stack([
        np.log1p(size), signs / count, np.log1p(signs), part(_DIGITS[data]) / np.maximum(size, 1),
        part(_CAPITALS[data]) / count, of_words(again) / count, np.log1p(of_words(again)),
        of_words(short == 1) / count, of_words(short > 14) / count, size / count / 8,
        part(data == 46) / count, (size < 2).astype(float),
    ], 1)
    return shape, size, first


def _with_neighbours(shape: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it (zeros at the ends)."""
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[1:], after[:-1] = shape[:-1], shape[1:]
    has = np.diff(first) > 0
    before[first[:-1][has]] = 0
    after[first[1:][has] - 1] = 0
    return np.concatenate([shape, before, after, np.ones((len(shape), 1))], 1)


def _marginals(odds: np.ndarray, stay: float, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(line is good), and P(line has the label of the line before it)."""
    emit = np.stack([np.zeros(len(odds)), np.clip(odds, -30, 30)], 1)
    emit = np.exp(emit - emit.max(1, keepdims=True))
    step = np.exp(np.array([[stay, 0.0], [0.0, stay]]) - max(stay, 0.0))
    ahead, back = np.ones_like(emit), np.ones_like(emit)
    steps = list(lockstep(first))
    for k, (_, at) in enumerate(steps):
        value = emit[at] if k == 0 else (ahead[at - 1] @ step) * emit[at]
        ahead[at] = value / value.sum(1, keepdims=True)
    for k in range(len(steps) - 2, -1, -1):
        at = steps[k + 1][1] - 1
        value = (back[at + 1] * emit[at + 1]) @ step
        back[at] = value / value.sum(1, keepdims=True)
    both = ahead * back
    good = both[:, 1] / both.sum(1)
    same = np.zeros(len(odds))
    later = np.ones(len(odds), bool)
    later[first[:-1][np.diff(first) > 0]] = False
    j = np.flatnonzero(later)
    pair = ahead[j - 1][:, :, None] * step[None] * (emit[j] * back[j])[:, None, :]
    same[j] = (pair[:, 0, 0] + pair[:, 1, 1]) / pair.sum((1, 2))
    return good, same


def _text_means(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    weight = size + 1.0
    total, whole = running_total(good * weight, float), running_total(weight, float)
    return ((total[first[1:]] - total[first[:-1]])
            / np.maximum(whole[first[1:]] - whole[first[:-1]], 1e-9))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 60, ridge: float = 1e-2) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hess = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hess, x.T @ (y - p) - ridge * w)
    return w


def _labelled_sample(texts: DataFrame, text: str, labels: DataFrame, key: str, label: str, max_texts: int) -> pa.Table:
    """At most ``max_texts`` distinct pairs of ``text`` and ``label``, those with the smallest hashes of the text.

    Labels are joined to hashes, and only texts drawn by their hash are moved.
    """
    digest = F.xxhash64(F.col(text))
    known = labels.select(key, F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    drawn = (texts.where(F.col(text).isNotNull()).select(key, digest.alias("digest")).join(known, key)
             .select("digest", "label").distinct().orderBy("digest", "label").limit(max_texts))
    return (texts.select(F.col(text).alias("text"), digest.alias("digest")).where("text is not null")
            .join(F.broadcast(drawn), "digest").select("digest", "label", "text").distinct()
            .toArrow().sort_by([("digest", "ascending"), ("label", "ascending")]))


def fit_line_model(texts: DataFrame, text: str, labels: DataFrame, key: str, label: str,
                   max_texts: int = 4000, rounds: int = 60) -> LineModel:
    """Learn from at most ``max_texts`` distinct texts whose ``label`` is 1 (good) or 0.

    ``labels`` holds the label of each ``key`` of ``texts``.
    Only whole texts are labelled.  Lines of good texts count as good; of a
    bad text those count as bad that a first line classifier finds unlike good
    ones, its worst line always among them.  The field is then fitted to these
    line labels by gradient ascent on their conditional likelihood.
    """
    sample = _labelled_sample(texts, text, labels, key, label, max_texts).combine_chunks()
    target = sample["label"].to_numpy().astype(float)
    if len(set(target)) < 2:  # nothing to tell apart: every text gets the share of good ones
        rate = (target.sum() + 1) / (len(target) + 2)
        return LineModel(np.zeros(12), np.ones(12), np.zeros(37), 0.0, 0.0, float(np.log(rate / (1 - rate))))
    shapes, sizes, counts = [], [], []
    for _, _, data, offsets in text_slices(sample["text"], SLICE_BYTES):
        shape, size, first = _line_features(data, offsets)
        shapes.append(shape), sizes.append(size), counts.append(np.diff(first))
    shape, size = np.concatenate(shapes), np.concatenate(sizes)
    first = running_total(np.concatenate(counts))
    mean, spread = shape.mean(0), shape.std(0) + 1e-6
    x = _with_neighbours((shape - mean) / spread, first)
    owner = np.repeat(np.arange(len(target)), np.diff(first))
    own = np.concatenate([x[:, :shape.shape[1]], x[:, -1:]], 1)
    y = target[owner]
    for _ in range(4):
        odds = own @ _logistic(own, y)
        worst = np.full(len(target), np.inf)
        np.minimum.at(worst, owner, odds)
        y = np.where(target[owner] == 1, 1.0, ((odds > 0) & (odds > worst[owner])).astype(float))
    w, stay = _logistic(x, y), 0.0
    later = np.ones(len(y), bool)
    later[first[:-1]] = False
    agree = np.zeros(len(y))
    agree[1:] = y[1:] == y[:-1]
    for _ in range(rounds):
        good, same = _marginals(x @ w, stay, first)
        w += 0.5 * ((x.T @ (y - good)) / len(y) - 1e-4 * w)
        stay += 2.0 * float((agree - same)[later].sum() / max(1, later.sum()))
    means = _text_means(_marginals(x @ w, stay, first)[0], size, first)
    slope, offset = _logistic(np.stack([means, np.ones(len(means))], 1), target, ridge=1e-3)
    return LineModel(mean, spread, w, stay, float(slope), float(offset))


def score_quality(texts: DataFrame, model: LineModel, text: str, keep: list[Column],
                  keep_text: bool = False) -> DataFrame:
    """Score every text between 0 and 1; higher means that label 1 is likelier.

    Returns the ``keep`` columns with ``score``, ``n_lines`` and ``good_share``
    (the length-weighted mean probability of its lines).  Null and empty texts
    are scored as one empty line.  With ``keep_text`` the text is returned too;
    it then passes through memory once, which it would not as one of ``keep``.
    """
    names = texts.select(*keep).columns
    rows = texts.select(F.struct(*keep).alias("keep"), F.col(text).alias("text"))
    schema = (rows.select("keep").schema
              .add("score", "double").add("n_lines", "integer").add("good_share", "double"))
    if keep_text:
        schema = schema.add("text", "string")

    def score(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                shape, size, first = _line_features(data, offsets)
                x = _with_neighbours((shape - model.mean) / model.spread, first)
                good, _ = _marginals(x @ model.weights, model.stay, first)
                share = _text_means(good, size, first)
                value = 1 / (1 + np.exp(-(model.slope * share + model.offset)))
                columns = [batch.column(0).slice(lo, hi - lo), pa.array(value),
                           pa.array(np.diff(first).astype(np.int32)), pa.array(share)]
                yield pa.RecordBatch.from_arrays(
                    columns + [batch.column(1).slice(lo, hi - lo)] * keep_text, names=schema.names)

    out = rows.mapInArrow(score, schema)
    return out.select(*(F.col("keep").getField(c).alias(c) for c in names),
                      "score", "n_lines", "good_share", *([F.col("text").alias(text)] if keep_text else []))
