"""Conversation repair against a search over all sequences of edits; all turns are made up for the test."""

from __future__ import annotations

import heapq
import itertools

from arrivalcast.llm.repair import Audits, cheapest_audit, repair_conversations


def by_search(turns: str) -> tuple[int, str]:
    """Shortest path over (turns read, roles written), with whole audits compared as texts."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if (i, roles) in done:
            continue
        done.add((i, roles))
        body = roles.removeprefix("s")
        if i == len(turns) // 2 and body == "ua" * (len(body) // 2) and (body or not roles):
            return cost, audit
        if body != ("ua" * len(body))[:len(body)]:
            continue
        if len(roles) <= len(turns) // 2 + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role))
        if i < len(turns) // 2:
            initial, fault = turns[2 * i:2 * i + 2]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles))
            if fault != "x":
                more = 5 * (fault == "t")
                if initial in "sua":
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, roles + role))


def test_audits_are_the_cheapest_and_first():
    kinds = ["s-", "u-", "a-", "t-", "ut", "at", "ux"]
    for n in range(5):
        for turns in itertools.product(kinds, repeat=n):
            code = "".join(turns)
            assert cheapest_audit(code) == by_search(code), code


def test_audits_with_equal_hashes_are_told_apart():
    audits = Audits()
    a, b = audits.add(0, "KKDK"), audits.add(0, "KKRK")
    audits.hashes = [0] * len(audits.hashes)
    assert audits.less(a, b) and not audits.less(b, a)
    assert audits.less(audits.ancestor(a, 2), a)


def test_a_long_conversation_is_repaired_whole():
    cost, audit = cheapest_audit("u-a-" * 20_000 + "u-")
    assert cost == 2 and len(audit) == 40_001 and audit.count("D") == 1


def test_conversations_with_odd_turns(spark):
    rows = [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day."), (1, 1, "assistant", "Good day."),
            (1, 4, "user", " \n"), (2, None, None, None), (3, 2, "user", "One."), (3, 5, "user", "Two!"),
            (4, 1, "", "No role?"), (4, 2, "assistant", "cut sho")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    found = {r[0]: tuple(r[1:]) for r in repair_conversations(table).collect()}
    assert found == {
        1: (2, 1, 1, 0, 1, 4, "KKDD", "user:Hello there.\nassistant:Good day."),
        2: (0, 1, 0, 0, 0, 2, "D", ""),
        3: (2, 0, 0, 0, 1, 1, "KR", "user:One.\nassistant:Two!"),
        4: (0, 0, 0, 1, 1, 4, "DD", "")}
    assert repair_conversations(table.limit(0)).count() == 0
