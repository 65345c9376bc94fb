"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation has an optional system turn and then pairs of user and
assistant turns.  Each turn is kept (K), given the role that fits (R) or deleted
(D), and turns may be inserted (I); the letters in order are the audit.  Turns
are read once: for each role that the repaired text may end with, only the
cheapest audit so far is kept.  Audits share their beginnings as linked nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}  # by the last role's initial
ROLE_NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
BLANKS = " \t\n\v\f\r"
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired string")
_FLUSH_CHARS = 4 << 20
_PRIME = (1 << 61) - 1


class Audits:
    """Strings of edits as a tree: a node is its parent's string and one letter more.

    Every node knows its ancestors 1, 2, 4 ... steps up and a rolling hash of its
    string, so the first difference of two strings is found in logarithmic time.
    """

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes, self.above = [""], [0], [0], [[]]

    def add(self, node: int, letters: str) -> int:
        for letter in letters:
            above, step = [node], 0
            while step < len(self.above[above[step]]):
                above.append(self.above[above[step]][step])
                step += 1
            self.letters.append(letter)
            self.depths.append(self.depths[node] + 1)
            self.hashes.append((self.hashes[node] * 1_000_003 + ord(letter)) % _PRIME)
            self.above.append(above)
            node = len(self.letters) - 1
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal; equal hashes are verified letter by letter."""
        if self.hashes[a] != self.hashes[b]:
            return False
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.above[a][0], self.above[b][0]
        return True

    def ancestor(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.above[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether a's string comes before b's."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.same(x, y):
            return self.depths[a] < self.depths[b]
        for step in reversed(range(len(self.above[x]))):
            if step < len(self.above[x]) and not self.same(self.above[x][step], self.above[y][step]):
                x, y = self.above[x][step], self.above[y][step]
        return self.letters[x] < self.letters[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.above[node][0]
        return "".join(reversed(letters))


def cheapest_audit(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, the first in ASCII order of equally cheap ones.

    ``turns`` has two characters for each turn: its role's initial, and ``x`` if
    it must go, ``t`` if it is cut short, or ``-``.
    """
    audits = Audits()

    def offer(found: dict, role: str, cost: int, node: int, letters: str) -> None:
        known = found.get(role)
        if known is None or cost <= known[0]:
            node = audits.add(node, letters)
            if known is None or cost < known[0] or audits.less(node, known[1]):
                found[role] = cost, node

    best = {"": (0, 0)}
    for initial, fault in zip(turns[::2], turns[1::2]):
        found: dict[str, tuple[int, int]] = {}
        stay = CUT_SHORT if fault == "t" else 0
        for last, (cost, node) in best.items():
            # A second insertion before one turn never pays: deleting is cheaper.
            for role, paid, letters in ((last, cost, ""), (NEXT_ROLE[last], cost + INSERT, "I")):
                offer(found, role, paid + DELETE, node, letters + "D")
                if fault != "x":
                    fits = NEXT_ROLE[role]
                    if initial == fits or (initial == "s" and not role):
                        offer(found, initial, paid + stay, node, letters + "K")
                    if initial != fits:
                        offer(found, fits, paid + stay + REROLE, node, letters + "R")
        best = found
    ends: dict[str, tuple[int, int]] = {}
    for last, missing in (("", ""), ("a", ""), ("u", "I"), ("s", "II")):
        if last in best:
            offer(ends, "", best[last][0] + INSERT * len(missing), best[last][1], missing)
    return ends[""][0], audits.text(ends[""][1])


_short_audit = lru_cache(1 << 14)(cheapest_audit)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that an audit leaves or inserts."""
    last, rows = "", iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLE_NAMES[NEXT_ROLE[last]]
        last = role[0]
        yield role, text


def _repair(rows: list[tuple]) -> tuple:
    """The result columns for one conversation's (turn, role, text) in order."""
    seen, codes = set(), []
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.rstrip(BLANKS)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            count[fault] += 1
        codes.append((role[:1] or " ") + ("-" if not fault else "t" if fault == "truncated" else "x"))
    code = "".join(codes)
    cost, audit = (_short_audit if len(code) <= 64 else cheapest_audit)(code)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(code[::2], code[2::2]))
    repaired = "\n".join(f"{role}:{text}" for role, text in apply_audit([row[1:] for row in rows], audit))
    return gaps, *count.values(), illegal, cost, audit, repaired


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Repair every conversation at the least cost; one row for each.

    Turns are taken by number (nulls first), role and text; a null role or text
    counts as one blank.  A turn without a visible character is ``blank``, one
    whose role and text came before is a ``duplicate``, and one that does not end with
    ``.``, ``!`` or ``?`` is ``truncated``; the first that applies counts.  Blank and duplicate
    turns are always deleted.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles do not follow each other.  ``repaired`` holds a line ``role:text`` for each turn.
    Other columns are ignored, and an empty table gives no rows.

    Conversations spread over the tasks by key and are read as a sorted stream, so
    a task holds one conversation at a time, which is also one value of the result.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col(conversation).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text"))
    schema = rows.select(F.col("key").alias(conversation)).schema
    for field in RESULT.split(", "):
        schema = schema.add(*field.split(" "))

    key_type = to_arrow_type(schema[0].dataType)

    def repair(batches):
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        keys, results, held = [], [], 0

        def flush():
            columns = [pa.array(column) for column in zip(*results)]
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), *columns], names=schema.names)

        for key, group in groupby(stream, key=lambda row: row[0]):
            keys.append(key)
            results.append(_repair([row[1:] for row in group]))
            held += len(results[-1][-1]) + 100
            if held >= _FLUSH_CHARS:
                yield flush()
                keys, results, held = [], [], 0
        if keys:
            yield flush()

    return rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").mapInArrow(repair, schema)
