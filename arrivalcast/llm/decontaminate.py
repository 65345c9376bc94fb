"""Benchmark items inside a text corpus, copied or paraphrased.

Passages of all texts are weighted by term frequency and rarity and projected
onto the leading directions of a randomised singular value decomposition, whose
products are summed where the passages are.  Passages near an item there are
candidates.  A candidate counts if its longest common subsequence with the item
is long, or if it is shorter but holds the item's answer, its last sentence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.llm.textblocks import (
    LOWER,
    SIGNS,
    running_total,
    span_hashes,
    text_slices,
    word_spans,
)

SLICE_BYTES = 1 << 18
CELL_WORDS = 16
MAX_ITEMS = 5000


@dataclass(frozen=True)
class ItemIndex:
    """Items in the latent space, and the weighted projection of their vocabulary."""

    vocabulary: np.ndarray
    projection: np.ndarray
    latent: np.ndarray
    keys: list
    words: list[list[int]]
    answers: list[list[int]]


def _cells(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray):
    """Number every word by the vocabulary (others get its size) and cut texts into cells.

    Returns the numbers, each text's first word, each cell's first word and
    each text's first cell.  Texts without words have no cell.
    """
    low = LOWER[data]
    starts, ends, first = word_spans(low, offsets, SIGNS)
    hashes = span_hashes(low, starts, ends)
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
    number = np.where(vocabulary[at] == hashes, at, len(vocabulary)) if len(vocabulary) else at
    count = -(-np.diff(first) // CELL_WORDS)
    cells = running_total(count)
    owner = np.repeat(np.arange(len(count)), count)
    begin = first[:-1][owner] + CELL_WORDS * (np.arange(cells[-1]) - cells[:-1][owner])
    return number, first, begin, cells


def _known_words(number: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that are in a vocabulary of ``size``, and the cell of each."""
    cell = np.zeros(len(number), np.int64)
    cell[begin[1:]] = 1
    use = number < size
    return number[use], np.cumsum(cell)[use]


def _corpus_products(texts: DataFrame, vocabulary: np.ndarray, test: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word counts, and the product of passages' term counts with themselves and ``test``."""
    size, rank = test.shape

    def multiply(batches):
        counts, product, columns = np.zeros(size, np.int64), np.zeros((rank, size)), test.T.copy()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                number, _, begin, _ = _cells(data, offsets, vocabulary)
                counts += np.bincount(number, minlength=size)
                known, cell = _known_words(number, begin, size - 1)
                for k in range(rank):
                    sums = np.bincount(cell, weights=columns[k][known], minlength=len(begin))
                    product[k] += np.bincount(known, weights=sums[cell], minlength=size)
        yield pa.RecordBatch.from_arrays(
            [pa.array([counts.tobytes()]), pa.array([product.astype(np.float32).tobytes()])],
            names=["counts", "product"])

    # Few tasks with many texts each: the driver gets as many sums, and a task needs one Python worker only.
    done = texts.coalesce(max(1, math.isqrt(texts.rdd.getNumPartitions()))).mapInArrow(
        multiply, "counts binary, product binary").toArrow()
    counts = sum((np.frombuffer(b, np.int64) for b in done["counts"].to_pylist()), np.zeros(size, np.int64))
    product = sum((np.frombuffer(b, np.float32).astype(float) for b in done["product"].to_pylist()),
                  np.zeros(size * rank))
    return counts, product.reshape(rank, size).T


def index_items(texts: DataFrame, items: DataFrame, text: str, item_key: str, item_text: str,
                rank: int = 64, seed: int = 5) -> ItemIndex:
    """Fit the latent space to all texts and the items, over the items' vocabulary.

    Items without words are left out: they cannot leak.
    """
    table = items.select(item_key, item_text).where(F.col(item_text).isNotNull()).toArrow()
    hashes, answers = [], []
    for value in table[item_text].to_pylist():
        raw = value.encode()
        data = LOWER[np.frombuffer(raw, np.uint8)]
        starts, ends, _ = word_spans(data, np.array([0, len(data)]), SIGNS)
        hashes.append(span_hashes(data, starts, ends))
        body = raw.rstrip(b" \r\n\t.!?")
        last = max(body.rfind(b". "), body.rfind(b"? "), body.rfind(b"! "), body.rfind(b"\n"))
        answers.append(hashes[-1][starts > last])
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    size = len(vocabulary) + 1  # the last row is for all other words
    test = np.random.default_rng(seed).normal(size=(size, rank)).astype(np.float32)
    test[-1] = 0
    counts, product = _corpus_products(texts.select(text), vocabulary, test)
    rarity = np.log((counts.sum() + size) / (counts + 1.0))
    rarity[-1] = 0
    rows = np.zeros((len(hashes), size))
    for i, own in enumerate(hashes):
        np.add.at(rows[i], np.searchsorted(vocabulary, own), 1)
    weighted = rows * rarity
    # The items join the corpus with as much weight as all of it, so that the
    # directions that tell them apart are among the leading ones.
    own = weighted.T @ (weighted @ test)
    corpus = product * rarity[:, None]
    corpus *= np.linalg.norm(own) / max(np.linalg.norm(corpus), 1e-9) * 0.5
    basis, _, _ = np.linalg.svd(own + corpus, full_matrices=False)
    projection = (basis * rarity[:, None] ** 2).astype(np.float32)  # rare words tell passages apart
    latent = rows.astype(np.float32) @ projection
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    number = lambda own: np.searchsorted(vocabulary, own).tolist()
    full = [i for i, own in enumerate(hashes) if len(own)]
    keys = table[item_key].to_pylist()
    return ItemIndex(vocabulary, projection, latent[full], [keys[i] for i in full],
                     [number(hashes[i]) for i in full], [number(answers[i]) for i in full])


def _positions(words: list[int]) -> dict[int, int]:
    masks = defaultdict(int)
    for i, word in enumerate(words):
        masks[word] |= 1 << i
    return masks


def common_subsequence(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    full = (1 << size) - 1
    row = full
    for word in words:
        match = row & masks.get(word, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return size - row.bit_count()


def find_leaks(texts: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str,
               min_cosine: float = 0.7, min_common: float = 0.75, min_paraphrase: float = 0.6) -> DataFrame:
    """Texts that hold a benchmark item, one row for each text and item.

    Returns ``key``, ``item``, ``common`` (the share of the item's words in the
    longest common subsequence), ``answer`` (that share of its answer) and
    ``first_word``.  ``min_common`` is enough by itself; from
    ``min_paraphrase`` the whole answer must be there too.  Null and wordless
    texts and items match nothing.  Items are taken ``MAX_ITEMS`` at a time.
    """
    blocks = max(1, -(-items.count() // MAX_ITEMS))
    found = None
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64(item_key), F.lit(blocks)) == block)
        index = index_items(texts, part, text, item_key, item_text)
        hits = _search(texts, index, key, text, items.schema[item_key].dataType.simpleString(),
                       min_cosine, min_common, min_paraphrase)
        found = hits if found is None else found.unionByName(hits)
    return found


def _search(texts, index, key, text, item_type, min_cosine, min_common, min_paraphrase) -> DataFrame:
    masks = [dict(_positions(w)) for w in index.words]
    columns = index.projection.T.copy()
    answer_masks = [dict(_positions(w)) for w in index.answers]

    def search(batches):
        for batch in batches:
            for lo, _, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                best = {}
                number, first, begin, cells = _cells(data, offsets, index.vocabulary)
                for cell, item in _near_cells(number, begin, cells):
                    owner = int(np.searchsorted(cells, cell, side="right")) - 1
                    size = len(index.words[item])
                    start = max(int(first[owner]), int(begin[cell]) - size)
                    window = number[start:min(int(first[owner + 1]), int(begin[cell]) + 2 * CELL_WORDS + size)].tolist()
                    common = common_subsequence(masks[item], size, window) / size
                    if common < min_paraphrase or common <= best.get((owner, item), (0,))[0]:
                        continue
                    answer = index.answers[item]
                    held = common_subsequence(answer_masks[item], len(answer), window) / max(1, len(answer))
                    if common >= min_common or held == 1:
                        best[owner, item] = (common, held, start - int(first[owner]))
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([lo + r for r, _ in rows], pa.int64())),
                     pa.array([index.keys[i] for _, i in rows], item_arrow),
                     *(pa.array([best[r][k] for r in rows], t) for k, t in enumerate((pa.float64(), pa.float64(), pa.int32())))],
                    names=["key", "item", "common", "answer", "first_word"])

    def _near_cells(number, begin, cells):
        if not len(begin) or not len(index.latent):
            return []
        known, cell = _known_words(number, begin, len(index.vocabulary))
        half = np.stack([np.bincount(cell, weights=column[known], minlength=len(begin))
                         for column in columns], 1).astype(np.float32)
        passage = half.copy()
        joined = np.ones(len(half), bool)  # a cell and the next one of the same text
        joined[cells[1:][np.diff(cells) > 0] - 1] = False
        follow = np.flatnonzero(joined)
        passage[follow] += half[follow + 1]
        passage /= np.maximum(np.linalg.norm(passage, axis=1, keepdims=True), 1e-9)
        return np.argwhere(passage @ index.latent.T >= min_cosine).tolist()

    item_arrow = pa.array(index.keys).type if index.keys else pa.null()
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        search, f"key {kind}, item {item_type}, common double, answer double, first_word int").withColumnRenamed("key", key)
