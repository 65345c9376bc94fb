"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The blanks, the pieces and the byte fallback of a model compile into one
transducer over characters, whose states are the piece read last.  An arc that
no encoding of the model takes has infinite weight: two pieces may only follow
one another if merging would never have joined characters across their border.
Composed with a word, it leaves one path of finite weight to every position,
so the tropical shortest path is found by one pass over the positions.

Only models of merged pieces (BPE) that change nothing but blanks are compiled;
one with a character map or with weighted (unigram) pieces is refused.
"""

from __future__ import annotations

import math
import re
from array import array
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

BLANK = "▁"
MAX_CACHED_WORDS = 300_000
MAX_BORDERS = 500_000
_RUNS = re.compile(f"{BLANK}+[^{BLANK}\n]*|\n|[^{BLANK}\n]+")


class _Words(dict):
    """Encoded words; one that is missing is encoded and remembered.

    When half the bound is reached, the words become the older ones and are
    dropped at the next turn unless they are met again, so frequent words stay.
    """

    def __init__(self, transducer: PieceTransducer) -> None:
        super().__init__()
        self.transducer, self.older = transducer, {}

    def __missing__(self, word: str) -> bytes:
        code = self.older.get(word)
        if code is None:
            code = self.transducer.encode_word(word) if word else b""
        self[word] = code
        return code

    def turn(self) -> None:
        self.older = dict(self)
        self.clear()


@dataclass
class PieceTransducer:
    """Arcs and border weights of one model; words met before are remembered up to a bound."""

    ids: dict[str, int]
    rank: dict[str, float]
    blanks: dict[int, int]
    bytes_of: list[bytes]
    byte_ids: list[int]
    dummy_prefix: bool
    longest: int = 1
    heads: dict[str, list] = field(default_factory=dict)
    tails: dict[str, list] = field(default_factory=dict)
    border: dict[str, dict[str, bool]] = field(default_factory=dict)
    n_borders: int = 0
    table: tuple | None = None

    def __post_init__(self) -> None:
        self.words = _Words(self)

    def _add_char(self, char: str) -> None:
        self.heads[char] = self.tails[char] = [(char, -1.0, math.inf)]

    def _add_piece(self, piece: str, rank: float) -> None:
        """Add a piece by the one division of it into two that merging would reach."""
        for cut in range(1, len(piece)):
            a, b = piece[:cut], piece[cut:]
            if a in self.tails and b in self.heads and self._may_follow(a, b):
                self.heads[piece] = [(piece, rank, math.inf), *self._within(self.heads[a], rank)]
                self.tails[piece] = [(piece, rank, math.inf), *self._within(self.tails[b], rank)]
                self.longest = max(self.longest, len(piece))
                break
        self.rank[piece] = rank

    @staticmethod
    def _within(spine: list, rank: float) -> list:
        (top, born, _), *rest = spine
        return [(top, born, rank), *rest]

    def _may_follow(self, a: str, b: str) -> bool:
        """Whether no merge ever joins an end of ``a`` to a beginning of ``b``.

        Each such part exists from the rank that makes it to the rank that
        merges it into a longer one; of equal ranks the left merge comes first.
        """
        for left, left_born, left_gone in self.tails[a]:
            for right, right_born, right_gone in self.heads[b]:
                rank = self.rank.get(left + right)
                if rank is not None and left_born < rank < left_gone and right_born < rank <= right_gone:
                    return False
        return True

    def _new_border(self, left: str, right: str) -> bool:
        """Compute and remember one border weight; unknown characters get their state here."""
        for char in (left, right):
            if char not in self.heads:
                self._add_char(char)
        if self.n_borders >= MAX_BORDERS:
            self.border.clear()
            self.n_borders = 0
        self.n_borders += 1
        free = self.border.setdefault(left, {})[right] = self._may_follow(left, right)
        return free

    def shortest_path(self, word: str) -> list[str]:
        """The pieces of a word; characters without a piece stay single.

        All finite paths to a position are the same path, so the first one
        found is the shortest.  Long arcs are tried first, and a position from
        which the end cannot be reached is never entered again.
        """
        heads, border, size = self.heads, self.border, len(word)
        path, at, end, dead = [], 0, min(size, self.longest), None
        while at < size:
            piece = word[at:end]
            if end - at > 1 and piece not in heads:
                end -= 1
                continue
            free = dead is None or end not in dead
            if free and path:
                known = border.get(path[-1])
                free = known.get(piece) if known else None
                if free is None:
                    free = self._new_border(path[-1], piece)
            if free:
                path.append(piece)
                at = end
                end = min(size, at + self.longest)
                continue
            while end - at == 1:
                dead = dead or set()
                dead.add(at)
                end = at
                at -= len(path.pop())
            end -= 1
        return path

    def encode_word(self, word: str) -> bytes:
        out, blanks = [], 0
        if word.startswith(BLANK * 2) or word == BLANK:
            body = word.lstrip(BLANK)
            blanks = len(word) - len(body)
            path = self.shortest_path(BLANK + body)
            if path[0] == BLANK:
                path = path[1:]
            else:
                blanks -= 1
        else:
            path = self.shortest_path(word)
        while blanks:  # blanks join from the left, as long as there is a piece for them
            size = max(n for n in self.blanks if n <= blanks)
            out.append(self.blanks[size])
            blanks -= size
        for piece in path:
            known = self.ids.get(piece)
            if known is None:
                out += [self.byte_ids[b] for b in piece.encode()]
            else:
                out.append(known)
        return array("i", out).tobytes()

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        text = (BLANK * self.dummy_prefix + text).replace(" ", BLANK)
        if BLANK * 2 in text:
            parts = _RUNS.findall(text)
        else:
            parts = text.replace(BLANK, f" {BLANK}").replace("\n", " \n ").split(" ")
        words = self.words
        if len(words) > MAX_CACHED_WORDS // 2:
            words.turn()
        return b"".join([words[part] for part in parts])

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that are no UTF-8 become replacement characters."""
        table = self.bytes_of
        text = b"".join([table[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text[:1] == " " else text


    def decode_column(self, column: pa.ListArray) -> pa.Array:
        """Decode many texts at once by copying the bytes of all their pieces."""
        if self.table is None:
            sizes = np.array([len(b) for b in self.bytes_of])
            self.table = sizes, np.cumsum(sizes) - sizes, np.frombuffer(b"".join(self.bytes_of), np.uint8)
        sizes, place, letters = self.table
        ids = column.flatten().to_numpy()
        counts = column.value_lengths().fill_null(0).to_numpy()
        size = sizes[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = letters[np.repeat(place[ids] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        keep = np.ones(len(data), bool)
        begin = bounds[:-1][np.diff(bounds) > 0]
        keep[begin] = (data[begin] != 32) | (not self.dummy_prefix)
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        text = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(bounds.astype(np.int64)),
                                                                      pa.py_buffer(data[keep])])
        try:
            text.validate(full=True)
        except pa.ArrowInvalid:  # ids that no text gives
            text = pa.array([self.decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in column],
                            pa.large_string())
        return pc.if_else(column.is_null(), pa.scalar(None, pa.string()), text.cast(pa.string()))


_compiled: dict[bytes, PieceTransducer] = {}


def compile_transducer(model: bytes) -> PieceTransducer:
    """Compile a serialised model of merged pieces; each process does so once."""
    if model in _compiled:
        return _compiled[model]
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rules, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE or rules.precompiled_charsmap \
            or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("the model must have merged pieces, byte fallback and plain normalisation")
    out = PieceTransducer({}, {}, {}, [], [0] * 256, rules.add_dummy_prefix)
    merged = []
    for number, piece in enumerate(proto.pieces):
        text, value = piece.piece, b""
        if piece.type == kinds.BYTE:
            value = bytes([int(text[3:5], 16)])
            out.byte_ids[value[0]] = number
        elif piece.type == kinds.NORMAL:
            value = text.replace(BLANK, " ").encode()
            out.ids[text] = number
            if text.strip(BLANK) == "":
                out.blanks[len(text)] = number
            elif len(text) > 1:
                merged.append((-piece.score, text))
        out.bytes_of.append(value)
    for char in {c for _, text in merged for c in text}:
        out._add_char(char)
    for rank, text in sorted(merged):
        out._add_piece(text, rank)
    _compiled[model] = out
    return out


def encode_pieces(texts: DataFrame, model_path: str, text: str, tokens: str = "tokens") -> DataFrame:
    """Replace the column ``text`` by its piece ids, an array of integers named ``tokens``.

    Empty texts give empty arrays and null texts null ones.  Every other
    column is kept, except one that already has the name ``tokens``.
    """
    model = Path(model_path).read_bytes()
    keep = [c for c in texts.columns if c not in (text, tokens)]

    def encode(column: pa.Array) -> pa.Array:
        transducer = compile_transducer(model)
        ids, ends = [], [0]
        for value in column:
            ids.append(transducer.encode(value.as_py() or ""))
            ends.append(ends[-1] + len(ids[-1]) // 4)
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)),
            mask=column.is_null())

    return _map_column(texts, keep, text, tokens, ArrayType(IntegerType()), encode)


def decode_pieces(rows: DataFrame, model_path: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Replace the column ``tokens`` by its text; the other way round of ``encode_pieces``."""
    model = Path(model_path).read_bytes()
    keep = [c for c in rows.columns if c not in (text, tokens)]

    def decode(column: pa.Array) -> pa.Array:
        transducer = compile_transducer(model)
        return transducer.decode_column(column)

    return _map_column(rows, keep, tokens, text, "string", decode)


def _map_column(rows: DataFrame, keep: list[str], source: str, target: str, kind, function) -> DataFrame:
    quoted = [F.col(f"`{c}`") for c in keep]
    packed = rows.select(F.struct(*quoted, F.lit(0).alias("_")).alias("keep"), F.col(f"`{source}`").alias("value"))
    schema = packed.select("keep").schema.add("value", kind)

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), function(part.column(1))],
                                                 names=["keep", "value"])

    return packed.mapInArrow(run, schema).select(
        *(F.col("keep").getField(c).alias(c) for c in keep), F.col("value").alias(target))
