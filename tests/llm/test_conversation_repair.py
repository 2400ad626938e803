"""Conversation repair against a search over all edits. The chats are made up, damage included."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from msglake.llm import conversations as C

SPACE = " \t\n\v\f\r"


def best_repair(rows):
    """Report columns and repaired lines of one conversation, by uniform-cost search."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    turns = [r[1] for r in rows if r[0]]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    seen, faults = set(), []
    for _, _, role, text in rows:
        words = text.strip(SPACE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else
                      "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
            return (gaps, *counts, illegal, cost, audit), [f"{r}:{t}" for r, t in out]
        steps = [(3, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                more, text = 3 * (faults[i] == "truncated"), rows[i][3]
                steps += [(more, "K", i + 1, rows[i][2], text)]
                steps += [(3 + more, "R", i + 1, role, text) for role in ("user", "assistant")]
        for more, edit, to, role, text in steps:
            if role and last + role[:1] in ("s", "u", "su", "ua", "au"):
                heapq.heappush(queue, (cost + more, audit + edit, to, role[:1], (*out, (role, text))))


@pytest.mark.parametrize("shortest", [2, 64])
def test_repairs(spark, tmp_path, monkeypatch, shortest):
    monkeypatch.setattr(C, "_SHORTEST", shortest)  # few turns then make many stretches
    rng = random.Random(shortest)
    texts = ["Where is the harbour?", "It is behind the hill.", "And the", "  \n", "", None, "Thanks! ", "Thanks!"]
    rows = []
    for conv in [None, *range(40)]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]), role, rng.choice(texts)))
    rows += [(99, i, "user" if i % 3 else "assistant", f"Sentence {i}{'.' * (i % 5 > 0)}") for i in range(200)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("stretch", F.lit("x"))
    report, repaired = C.repair_conversations(frame.repartition(3), str(tmp_path / "c"))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in C.conversation_digests(repaired).collect()}
    for conv in {r[0] for r in rows}:
        want, lines = best_repair([r[1:] for r in rows if r[0] == conv])
        assert found[conv] == want, conv
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_empty_table(spark, tmp_path):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, repaired = C.repair_conversations(turns, str(tmp_path / "c"))
    assert report.collect() == [] and C.conversation_digests(repaired).collect() == []
