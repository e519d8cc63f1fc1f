"""Repair the turn structure of conversations with the cheapest edits.

A conversation should open with at most one system message and then alternate
between user and assistant, ending with an answer; it may also be empty. Every
message is kept (free), given the role that fits (3), or deleted (4), and empty
messages may be inserted anywhere (3). Blank and repeated messages must be
deleted; a cut-off message that stays costs 3 more. Among the cheapest repairs
the one whose audit (one letter per edit: D, I, K or R) sorts first is taken.

What an edit may do next depends only on the last role kept, so a stretch of
messages is a matrix: the cheapest cost, and the audit, from each state to each
other. Messages are reduced to symbols (role and fault), Re-Pair replaces pairs
of symbols that recur by rules, and every rule's matrix is the product of its two
parts, computed once and shared by all conversations of a task. Audits are ropes,
so a rule does not copy those of its parts.

Messages are shuffled once, by conversation, and read in order as a stream. A
conversation longer than an Arrow batch is carried on as one open repair per
state, so a task never holds a whole one; an earlier copy of a message is found
by a separate grouping of digests and arrives as a mark in the stream.

Null roles and texts are read as one space, null turns come first, and rows with
equal turns are ordered by role, then text. Repeated rows are repeated messages.
Null ids form one conversation. An empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studypay.llm.batches import slices

START, SYSTEM, USER, ASSISTANT = range(4)
#: State that each kept role leads to, by the state before it.
FOLLOWS = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
#: State that an inserted or relabelled message leads to: whichever role is due.
DUE = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")
ROLES = "sua?"
#: Symbol of a message that must go; the others are 1 + 2 * role + cut off.
GONE = 0
#: Audits up to this length are plain strings, longer ones are pairs of ropes.
PLAIN = 256
#: Rules remembered by a task; beyond that it starts afresh.
MOST_RULES = 50_000


def join(a, b):
    """The rope of ``a`` followed by ``b``."""
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= PLAIN:
        return a + b
    return (a, b)


def flat(rope) -> str:
    """The text of a rope."""
    out, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            out.append(top)
        else:
            stack += (top[1], top[0])
    return "".join(out)


def better(a, b) -> bool:
    """Whether repair ``a`` (cost, audit) goes before ``b``; None is no repair."""
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    return a[1] is not b[1] and flat(a[1]) < flat(b[1])


def message_matrix(symbol: int) -> list[list]:
    """Cheapest (cost, audit) between states over one message and the insertions before it."""
    role, cut = (ROLES[(symbol - 1) // 2], (symbol - 1) % 2) if symbol != GONE else (None, 0)
    table: list[list] = [[None] * 4 for _ in range(4)]
    for start in range(4):
        at = start
        for inserted in range(3):
            edits = [(at, DELETE, "D")]
            if symbol != GONE:
                edits.append((DUE[at], RELABEL + CUT_OFF * cut, "R"))
                if at in FOLLOWS.get(role, {}):
                    edits.append((FOLLOWS[role][at], CUT_OFF * cut, "K"))
            for end, cost, letter in edits:
                found = (cost + INSERT * inserted, "I" * inserted + letter)
                if better(found, table[start][end]):
                    table[start][end] = found
            at = DUE[at]
    return table


def follow(row: list, table: list[list]) -> list:
    """Extend the repairs that lead to each state (``row``) by a matrix."""
    out = [None] * 4
    for middle, first in enumerate(row):
        if first is None:
            continue
        for end, second in enumerate(table[middle]):
            if second is not None:
                found = (first[0] + second[0], join(first[1], second[1]))
                if better(found, out[end]):
                    out[end] = found
    return out


class Grammar:
    """Re-Pair rules with their matrices, kept from batch to batch."""

    def __init__(self):
        self.tables = [message_matrix(s) for s in range(1 + 2 * len(ROLES))]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, pair: tuple[int, int]) -> int:
        if pair not in self.rules:
            self.rules[pair] = len(self.tables)
            self.tables.append([follow(row, self.tables[pair[1]]) for row in self.tables[pair[0]]])
        return self.rules[pair]

    def compress(self, sequences: list[tuple[int, ...]]) -> dict[tuple[int, ...], list[int]]:
        """Each distinct sequence in fewer symbols: the commonest pair becomes a rule until none occurs twice."""
        if len(self.rules) > MOST_RULES:
            self.__init__()
        distinct = list(dict.fromkeys(sequences))
        # Sequences are laid end to end with -1 between them, which takes part in no pair.
        line = np.concatenate([np.array([*s, -1], np.int64) for s in distinct]) if distinct else np.zeros(0, np.int64)
        while len(line) > 1:
            left, right = line[:-1], line[1:]
            inside = np.flatnonzero((left >= 0) & (right >= 0))
            pairs, where, times = np.unique(left[inside] << 32 | right[inside], return_inverse=True, return_counts=True)
            if not len(pairs) or times.max() < 2:
                break
            best = int(times.argmax())
            hits = inside[where == best]
            a, b = int(pairs[best]) >> 32, int(pairs[best]) & 0xFFFFFFFF
            if a == b:
                # In a run of one symbol, every other position starts a pair.
                opens = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
                place = np.arange(len(hits)) - np.repeat(opens, np.diff(np.append(opens, len(hits))))
                hits = hits[place % 2 == 0]
            line[hits] = self.rule((a, b))
            line = np.delete(line, hits + 1)
        ends = np.flatnonzero(line < 0)
        return {s: line[i + 1 : j].tolist() for s, i, j in zip(distinct, [-1, *ends[:-1]], ends)}


def edited(rows: list[tuple[str, str]], audit: str, state: int) -> Iterator[tuple[str, str]]:
    """The messages that an audit leaves of ``rows``, from a state on."""
    source = iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(source)
        if letter == "D":
            continue
        state = FOLLOWS[role[0]][state] if letter == "K" else DUE[state]
        yield (role if letter == "K" else NAMES[state]), text


@dataclass
class Repair:
    """The best repair so far that ends in one state."""

    cost: int = 0
    audit: str = ""
    digest: object = field(default_factory=hashlib.sha256)
    messages: list = field(default_factory=list)
    empty: bool = True

    def extended(self, cost: int, audit: str, kept: Iterator[tuple[str, str]], hold: bool) -> Repair:
        out = Repair(self.cost + cost, self.audit + audit, self.digest.copy(), list(self.messages), self.empty)
        for role, text in kept:
            out.digest.update(f"{'' if out.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            out.empty = False
            if hold:
                out.messages.append({"role": role, "text": text})
        return out


def message_key(role: str, text: str) -> bytes:
    """Digest by which copies of a message are found; :func:`repair` computes the same one on the tables."""
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()


class Conversation:
    """One conversation as it streams past: counts, and the open repairs by state."""

    def __init__(self, name, hold: bool):
        self.name, self.hold = name, hold
        self.open: dict[int, Repair] = {START: Repair()}
        self.low = self.high = self.turn = self.role = None
        self.turns = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.seen, self.marks, self.before = False, set(), None
        self.symbols: list[int] = []
        self.rows: list[tuple[str, str]] = []

    def mark(self, turn, key: bytes) -> None:
        """Note that a message of this turn has an earlier copy."""
        self.next_turn(turn)
        self.marks.add(key)

    def next_turn(self, turn) -> None:
        if not self.seen or turn != self.turn:
            self.marks, self.before = set(), None
        self.turn, self.seen = turn, True

    def add(self, turn, role: str, text: str) -> None:
        """Take in the next message."""
        self.next_turn(turn)
        if turn is not None and turn != self.high:
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role[:1]
        bare = text.strip(SPACE)
        again = (role, text) == self.before or (self.marks and message_key(role, text) in self.marks)
        self.before = (role, text)
        fault = "blank" if not bare else "duplicate" if again else "truncated" if not bare.endswith(ENDS) else None
        if fault:
            self.faults[fault] += 1
        kind = ROLES.find(role[:1]) if role[:1] and role[:1] in "sua" else len(ROLES) - 1
        self.symbols.append(GONE if fault in ("blank", "duplicate") else 1 + 2 * kind + (fault == "truncated"))
        self.rows.append((role, text))

    def candidates(self, grammar: Grammar, short: list[int]) -> dict[int, tuple[int, str, int]]:
        """For each state that the waiting messages can end in: cost and audit over them, and the state they start from."""
        out: dict[int, tuple[int, str, int]] = {}
        for start, held in self.open.items():
            row = [(0, "") if s == start else None for s in range(4)]
            for symbol in short:
                row = follow(row, grammar.tables[symbol])
            for end, found in enumerate(row):
                if found is not None:
                    mine = (found[0], flat(found[1]), start)
                    old = out.get(end)
                    if old is None or self.total(mine) < self.total(old):
                        out[end] = mine
        return out

    def total(self, candidate: tuple[int, str, int]) -> tuple[int, str]:
        cost, audit, start = candidate
        return self.open[start].cost + cost, self.open[start].audit + audit

    def carry(self, grammar: Grammar, short: list[int]) -> None:
        """Apply the waiting messages to the repair of every state, when more may follow."""
        self.open = {
            end: self.open[start].extended(cost, audit, edited(self.rows, audit, start), self.hold)
            for end, (cost, audit, start) in self.candidates(grammar, short).items()
        }
        self.symbols, self.rows = [], []

    def finish(self, grammar: Grammar, short: list[int]) -> dict:
        """The result row; only the repair chosen in the end is written out."""
        last = []
        for end, (cost, audit, start) in self.candidates(grammar, short).items():
            missing = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}[end]
            last.append((cost + INSERT * missing, audit + "I" * missing, start))
        cost, audit, start = min(last, key=self.total)
        done = self.open[start].extended(cost, audit, edited(self.rows, audit, start), self.hold)
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return {
            "id": self.name, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": done.cost,
            "audit": done.audit, "repaired_sha256": done.digest.hexdigest(), "messages": done.messages,
        }


def repair(
    messages: DataFrame, also: DataFrame | None = None, id_col: str = "conv_id", keep_messages: bool = False
) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and the result's digest.

    ``messages`` holds ``id_col``, turn, role and text. Ids in ``also`` (same
    column) get a row even if they have no message left. Columns: the id; gaps
    (missing turn numbers), blank, duplicate and truncated (messages by their
    first fault), illegal (neighbours whose roles may not follow each other),
    cost, audit, repaired_sha256 (over ``role:text`` lines) and, with
    ``keep_messages``, the repaired messages themselves, which must then fit a
    task's memory for each conversation.
    """
    space = F.lit(" ")
    role, text = (F.coalesce(F.col(c).cast("string"), space) for c in ("role", "text"))
    rows = messages.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))
    keys = rows.select("id", "turn", digest.alias("key"))
    place = F.struct("turn")
    earliest = F.min(place).over(Window.partitionBy("id", "key"))
    later = keys.withColumn("late", place > earliest).where("late").select("id", "turn", "key").distinct()
    none = F.lit(None)
    stream = rows.select("id", "turn", F.lit(1).alias("kind"), "role", "text", none.cast("binary").alias("key"))
    stream = stream.union(later.select("id", "turn", F.lit(0), none.cast("string"), none.cast("string"), "key"))
    if also is not None:
        ids = also.select(F.col(id_col), none.cast("long"), F.lit(2), none.cast("string"), none.cast("string"), none.cast("binary"))
        stream = stream.union(ids)
    order = [F.col("id"), F.col("turn").asc_nulls_first(), "kind", "role", "text"]
    kind = messages.schema[id_col].dataType.simpleString()
    columns = (
        f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string, messages array<struct<role string, text string>>"
    )

    def run(batches):
        grammar, current = Grammar(), None
        for batch in batches:
            for part in slices(batch):
                done = []
                for name, turn, what, role, text, key in zip(*(c.to_pylist() for c in part.columns)):
                    if current is None or name != current.name:
                        if current is not None:
                            done.append(current)
                        current = Conversation(name, keep_messages)
                    if what == 1:
                        current.add(turn, role, text)
                    elif what == 0:
                        current.mark(turn, key)
                short = grammar.compress([tuple(c.symbols) for c in (*done, current)])
                results = [c.finish(grammar, short[tuple(c.symbols)]) for c in done]
                current.carry(grammar, short[tuple(current.symbols)])
                if results:
                    yield from answer(results)
        if current is not None:
            yield from answer([current.finish(grammar, [])])

    def answer(results):
        yield pa.RecordBatch.from_pylist(results, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(columns))
    found = stream.repartition("id").sortWithinPartitions(*order).mapInArrow(run, columns)
    return found.withColumnRenamed("id", id_col) if keep_messages else found.drop("messages").withColumnRenamed("id", id_col)
