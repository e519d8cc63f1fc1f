"""Conversation repair against a search over all edits, on made-up chat turns."""

import hashlib
import heapq
import random

import pytest

from studypay.llm.conversation_repair import flat, repair

SCHEMA = "conv_id long, turn long, role string, text string, id string, kind int, cost double"


def expected(rows):
    """Result of one conversation, by shortest path over (messages read, last role)."""
    rows = sorted(
        ((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]),
    )
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\r\x0b\x0c")
        again = (role, text) in seen
        seen.add((role, text))
        faults.append("blank" if not bare else "duplicate" if again else "truncated" if bare[-1] not in ".!?" else "")
    first = [r[1][:1] for r in rows]
    turns = {r[0] for r in rows if r[0] is not None}
    counts = (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])),
    )
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            return (*counts, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
        if (at, last) in done:
            continue
        done.add((at, last))
        name = "assistant" if last == "u" else "user"
        heapq.heappush(waiting, (cost + 3, audit + "I", at, name[0], (*kept, name + ":")))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, last, kept))
        if faults[at] in ("", "truncated"):
            more = 3 if faults[at] else 0
            heapq.heappush(waiting, (cost + 3 + more, audit + "R", at + 1, name[0], (*kept, f"{name}:{text}")))
            if role[:1] == name[0] or (role[:1] == "s" and not last):
                heapq.heappush(waiting, (cost + more, audit + "K", at + 1, role[:1], (*kept, f"{role}:{text}")))


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 7, 0.5) for r in rows], SCHEMA).repartition(3)


def result(df):
    return {r["conv_id"]: tuple(r)[1:] for r in df.collect()}


def chats(count, longest, seed):
    """Made-up conversations with every kind of fault."""
    rng = random.Random(seed)
    texts = ["Yes.", "No?", "Well", "", " \t", None, "Go on!", "ü.", "a:b.", "And then ", "Fine. "]
    rows = []
    for conv in range(count):
        for turn in range(rng.randint(1, longest)):
            at = rng.choice([turn, turn, turn, turn + 2, None])
            row = (conv, at, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def by_conversation(rows):
    groups = {}
    for conv, *rest in rows:
        groups.setdefault(conv, []).append(rest)
    return {conv: expected(held) for conv, held in groups.items()}


def test_equals_search_over_all_edits(spark):
    rows = chats(300, 9, seed=1)
    assert result(repair(table(spark, rows))) == by_conversation(rows)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_longer_than_a_batch(spark, small_batches):
    rows = chats(12, 120, seed=2)
    assert result(repair(table(spark, rows))) == by_conversation(rows)


def test_one_conversation_with_most_rows(spark):
    rng = random.Random(3)
    rows = [(1, t, rng.choice(["user", "assistant"]), f"{t}{rng.choice(['.', ''])}") for t in range(3000)]
    rows += [(2, 0, "user", "Hi."), (2, 1, "assistant", "Hello.")]
    assert result(repair(table(spark, rows))) == by_conversation(rows)


def test_messages_and_ids_without_messages(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Thanks")]
    gone = spark.createDataFrame([(1,), (5,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair(table(spark, rows), also=gone, keep_messages=True).collect()}
    assert found.keys() == {1, 5, None}
    # The cut-off question goes, and an empty one is put before the answer.
    assert (found[1]["audit"], found[1]["cost"]) == ("KIKD", 7)
    assert [m["role"] for m in found[1]["messages"]] == ["system", "user", "assistant"]
    digest = hashlib.sha256("\n".join(f"{m['role']}:{m['text']}" for m in found[1]["messages"]).encode()).hexdigest()
    assert found[1]["repaired_sha256"] == digest
    assert tuple(found[5])[1:-1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    assert repair(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_audits_are_ropes():
    rope = "K"
    for _ in range(12):
        rope = (rope, rope)
    assert flat(rope) == "K" * 4096
