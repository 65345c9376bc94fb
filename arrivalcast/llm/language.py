"""Language identification of mixed-language text.

A word's script (by Unicode ranges) narrows the languages that it may be in.
Each remaining language scores the word by its letter trigrams, and a Viterbi
search with a penalty for switching labels every word, so that a text falls
into spans of one language each.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from arrivalcast.llm.textblocks import LOWER, lockstep, running_total, sample_texts, text_slices, word_spans

UNDETERMINED = "und"
SLICE_BYTES = 6 << 20
_BUCKETS = 1 << 16

_OTHER = 13
#: First code point of a range and the script it belongs to; 0 is for signs and for letters of other scripts.
SCRIPT_RANGES = [
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00AA, 1), (0x00AB, 0), (0x00B5, 1),
    (0x00B6, 0), (0x00BA, 1), (0x00BB, 0), (0x00C0, 1), (0x02B0, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4),
    (0x0590, 5), (0x0600, 6), (0x0780, 0), (0x0900, 7), (0x0980, 0), (0x0E00, 8), (0x0E80, 0), (0x10A0, 9),
    (0x1100, 10), (0x1200, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 11), (0x3100, 0), (0x3400, 12),
    (0xA000, 0), (0xAC00, 10), (0xD7B0, 0), (0xF900, 12), (0xFB00, 1), (0xFB07, 0), (0xFB50, 6), (0xFE00, 0),
    (0xFE70, 6), (0xFEFF, 0), (0xFF21, 1), (0xFF3B, 0), (0xFF41, 1), (0xFF5B, 0), (0xFF66, 11), (0xFFA0, 10),
    (0xFFE0, 0), (0x1D400, 1), (0x1D800, 0), (0x20000, 12), (0x323B0, 0),
]
_SPANS = ArrayType(StructType().add("first_word", "integer").add("end_word", "integer").add("lang", "string"))


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigrams by language, and the scripts that each is written in."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    low = LOWER[data].astype(np.uint32)
    low[(low <= 64) | ((low >= 91) & (low <= 96)) | ((low >= 123) & (low < 128))] = 32
    code = low * np.uint32(0x9E3779B1)
    code[1:] += low[:-1] * np.uint32(0x85EBCA77)
    code[2:] += low[:-2] * np.uint32(0xC2B2AE3D)
    return (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


@cache
def _script_table() -> np.ndarray:
    """Script of every code point; letters outside the listed ranges share one of their own."""
    edges, names = zip(*SCRIPT_RANGES)
    table = np.repeat(np.asarray(names, np.uint8), np.diff([*edges, sys.maxunicode + 1]))
    rest = np.flatnonzero(table == 0)
    table[[c for c in rest.tolist() if unicodedata.category(chr(c))[0] == "L"]] = _OTHER
    return table


def _word_scripts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bit set of the scripts in each word (bit 0: none)."""
    lead = data.astype(np.int32)
    wide = np.concatenate([lead, np.zeros(3, np.int32)])
    script = np.zeros(len(data), np.uint8)
    script[((data >= 65) & (data <= 90)) | ((data >= 97) & (data <= 122))] = 1
    at = np.flatnonzero(lead >= 0xC0)
    a, b, c, d = (wide[at + k] & (0x3F if k else 0xFF) for k in range(4))
    point = np.where(a < 0xE0, (a & 0x1F) << 6 | b, np.where(
        a < 0xF0, (a & 0x0F) << 12 | b << 6 | c, (a & 0x07) << 18 | b << 12 | c << 6 | d))
    script[at] = _script_table()[np.minimum(point, sys.maxunicode)]
    if not len(starts):
        return np.zeros(0, np.uint16)
    bits = (np.uint16(1) << script.astype(np.uint16))
    return np.bitwise_or.reduceat(bits, starts) & np.uint16(0xFFFE)


def fit_language_model(texts: DataFrame, text: str, lang: str,
                       max_texts: int = 4000, min_script_share: float = 0.01) -> LanguageModel:
    """Learn trigram frequencies from at most ``max_texts`` distinct labelled texts.

    The texts are picked by a hash of their content, so the sample does not
    depend on partitioning.  Its bound is what keeps the driver's share fixed.
    """
    labelled = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    sample = sample_texts(labelled, "lang", max_texts)
    names = np.asarray(sample["lang"].to_pylist(), object)
    languages = sorted(set(names))
    counts = np.zeros((len(languages), _BUCKETS))
    scripts = np.zeros((len(languages), 16))
    for lo, hi, data, offsets in text_slices(sample["text"], SLICE_BYTES):
        grams = _trigrams(data)
        starts, ends, first = word_spans(data, offsets)
        found = _word_scripts(data, starts, ends)
        for row in range(lo, hi):
            k = languages.index(names[row])
            i = row - lo
            counts[k] += np.bincount(grams[offsets[i]:offsets[i + 1]], minlength=_BUCKETS)
            own = found[first[i]:first[i + 1]]
            scripts[k] += [np.count_nonzero(own >> s & 1) for s in range(16)]
    total = counts.sum(1, keepdims=True)
    logs = np.log((counts + 0.1) / (total + 0.1 * _BUCKETS)).astype(np.float32)
    allowed = scripts >= min_script_share * np.maximum(1, scripts.sum(1, keepdims=True))
    return LanguageModel(languages, logs, allowed)


def _label_words(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word when a change of language costs ``penalty``."""
    n, k = scores.shape
    if not k:
        return np.zeros(n, np.int16)
    switched = np.zeros((n, k), bool)
    leader = np.zeros(n, np.int16)
    value = np.zeros((len(first) - 1, k), np.float32)
    steps = list(lockstep(first))
    for rows, at in steps:
        past = value[rows]
        top = past.max(1)
        leader[at] = past.argmax(1)
        jump = (top - np.float32(penalty))[:, None]
        switched[at] = past < jump
        value[rows] = np.maximum(past, jump) + scores[at]
    label = np.zeros(n, np.int16)
    state = value.argmax(1).astype(np.int16)
    last = first[1:] - 1
    for rows, _ in steps:  # the same sequences, walked from their ends
        step = last[rows]
        now = state[rows]
        label[step] = now
        state[rows] = np.where(switched[step, now], leader[step], now)
        last[rows] -= 1
    return label


def label_languages(texts: DataFrame, model: LanguageModel, text: str, keep: list[Column],
                    penalty: float = 12.0) -> DataFrame:
    """Label the spans of every text and name the language that covers most of it.

    Returns the ``keep`` columns with ``lang_pred``, ``score`` (the share of
    the words' bytes labelled so) and ``spans``, an array of (first word, end
    word, lang).  Null texts and texts without a letter get ``und``, 0 and no
    spans; equal shares go to the language first in the alphabet.
    """
    kept = texts.select(*keep)
    names = kept.columns
    rows = texts.select(F.struct(*keep).alias("keep"),
                        F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    schema = (rows.select("keep").schema
              .add("lang_pred", "string").add("score", "double")
              .add("spans", _SPANS))
    languages = [*model.languages, UNDETERMINED]

    def label(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                yield _label_slice(batch.column(0).slice(lo, hi - lo), data, offsets)

    def _label_slice(kept_rows, data, offsets):
        starts, ends, first = word_spans(data, offsets)
        grams, k = _trigrams(data), len(model.languages)
        scores = np.zeros((len(starts), k), np.float32)
        found = _word_scripts(data, starts, ends)
        for i in range(k):
            total = running_total(model.trigrams[i][grams], np.float64)
            bits = np.uint16(sum(1 << s for s in range(1, 16) if model.scripts[i][s]))
            scores[:, i] = total[np.minimum(ends + 1, len(data))] - total[starts]
            scores[(found != 0) & (found & bits == 0), i] -= 1000
        scores[found == 0] = 0  # numbers and signs belong to whatever surrounds them
        labels = _label_words(scores, first, penalty)
        weight = np.where(found != 0, ends - starts, 0) * bool(k)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        shares = np.bincount(owner * max(k, 1) + labels, weights=weight,
                             minlength=(len(first) - 1) * max(k, 1)).reshape(-1, max(k, 1))
        whole = shares.sum(1)
        best = np.where(whole > 0, shares.argmax(1), k)
        score = np.where(whole > 0, shares.max(1) / np.maximum(whole, 1), 0.0)
        turn = np.ones(len(labels), bool)
        turn[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(turn)
        end = np.append(begin[1:], len(labels))[:len(begin)]
        base = first[owner[begin]]
        names_of = pa.array(languages)
        spans = pa.StructArray.from_arrays(
            [pa.array((begin - base).astype(np.int32)), pa.array((end - base).astype(np.int32)),
             names_of.take(pa.array(labels[begin].astype(np.int32)))],
            names=["first_word", "end_word", "lang"])
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(begin, first).astype(np.int32)), spans)
        return pa.RecordBatch.from_arrays(
            [kept_rows, names_of.take(pa.array(best.astype(np.int32))), pa.array(score), lists],
            names=["keep", "lang_pred", "score", "spans"])

    out = rows.mapInArrow(label, schema)
    return out.select(*(F.col("keep").getField(c).alias(c) for c in names),
                      "lang_pred", "score", "spans")
