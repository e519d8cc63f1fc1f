"""Find credentials in texts by lexing assignments and following constants.

Three plain patterns give the base findings: a value assigned to a credential
name (``assign``), access-key ids (``access``) and long hexadecimal strings
(``hex``). On top of those, the assignments of source code and configuration are
lexed into name-literal pairs. A value is read past line ends, brackets and type
annotations; it may be quoted once or three times, an indented block, a bare word
of a configuration file, or several strings joined. Names in a value stand for the
constants defined under them, before or after, so ``db_password = K`` marks the
literal of ``K``. Names without a definition, calls and lookups are code, not literals.

A literal is reported (``literal``) when the sensitivity of the name that it
reaches times its randomness is high enough and no base finding covers it.

Null texts count as empty and have no findings. Rows are independent: repeated
rows are reported once each, and texts of any length are read whole. An empty
table gives an empty result.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.llm.batches import map_texts, read_table

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SEPARATOR = re.compile(r"[:=]")

#: The target of an assignment, with a closing quote or bracket and a type annotation, up to its separator.
TARGET = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["'`]?\]?(?:[ \t]*+:[ \t]*+[A-Za-z_][\w.]*+(?=[ \t]*+=[^=]))?+"""
    r"""[ \t]*+(?::=|=>|=(?![=~])|:(?![:/]))""",
    re.A,
)
#: A quoted string, unless it is itself the key of a pair.
STRING = re.compile(
    r"""(?:[A-Za-z]{1,2}(?=["']))?+(?:\"{3}(?P<three>.*?)\"{3}|'{3}(?P<triple>.*?)'{3}"""
    r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<back>[^`\n]*+)`)(?![ \t]*+(?::|=[^=]))""",
    re.S,
)
#: An indented block after ``|`` or ``>``, up to a line that opens another block.
BLOCK = re.compile(
    r"[ \t]*+[|>][+-]?[ \t]*+\r?\n(?P<block>(?P<pad>[ \t]++)(?!OPENS)[^\n]*+(?:\n(?P=pad)(?!OPENS)[^\n]*+)*+)".replace(
        "OPENS", r"[^\n]*:[ \t]*+[|>][+-]?[ \t\r]*+(?:\n|\Z)"
    )
)
#: A variable or a word without quotes, unless it is called, indexed or the target of another assignment.
BARE = re.compile(r"""[ \t]*+(?:\$\{(?P<variable>\w++)\}|\$?(?P<bare>[^\s"'`,;{}()\[\]<>$]++))(?![ \t]*+[(\[])""", re.A)
#: What may stand between a separator and a string, and between two strings that are joined.
GAP = re.compile(r"[\s(\[\\]*+")
JOINED = re.compile(r"[ \t]*+(?:(?:\+|\.\.?|&)\s*+|\\\r?\n\s*+|(?=[\"']))")
JOINED_IN_BRACKETS = re.compile(r"\s*+(?:(?:\+|\.\.?|&)\s*+|(?=[\"']))")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

#: How strongly one word of a target name says that its value is a credential.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.7, "private": 0.6,
    "signing": 0.5, "access": 0.4, "api": 0.4, "key": 0.4,
}
PLACEHOLDER = re.compile(r"(?i)^(?:none|null|true|false|changeme|example|placeholder|x+|\*+|\.+|\$\{.*|<.*|%.*)$")
MIN_SCORE = 0.5


def name_score(name: str) -> float:
    """0 to 1: the summed scores of the name's words, so ``access_key`` exceeds ``key``."""
    return min(1.0, sum(NAME_SCORES.get(w.lower(), 0.0) for w in set(NAME_PART.findall(name))))


def literal_score(value: str) -> float:
    """0 to 1: entropy per character against 3 bits; 0 for short values, prose and placeholders.

    Of a value with blanks, such as a key between header lines, the longest word counts if it is too long for prose.
    """
    if len(value) < 6 or PLACEHOLDER.match(value):
        return 0.0
    words = value.split()
    if len(words) != 1 or words[0] != value:
        value = max(words, key=len, default="")
        if len(value) < 32:
            return 0.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return min(1.0, bits / 3.0) * (1.0 if re.search(r"[\d\W_]", value) else 0.6)


def scrambled(word: str) -> bool:
    """Whether a word without quotes is a literal: letters, digits and cases change too often for a name or a formula."""
    parts = NAME_PART.findall(word)
    return any(p.isdigit() for p in parts) and 2 * len(parts) >= sum(map(len, parts))


def assignment_lines(text: str):
    """Start and end of each line that holds a separator."""
    hit = SEPARATOR.search(text)
    while hit:
        start = text.rfind("\n", 0, hit.start()) + 1
        end = text.find("\n", hit.end())
        end = len(text) if end < 0 else end
        yield start, end
        hit = SEPARATOR.search(text, end)


def value_parts(text: str, at: int) -> list[tuple[int, int, bool]]:
    """The strings and words (start, end, whether quoted) that make up the value after a separator."""
    block = BLOCK.match(text, at)
    if block:
        return [(*block.span("block"), True)]
    gap = GAP.match(text, at)
    joined = JOINED_IN_BRACKETS if "(" in gap[0] else JOINED
    parts: list[tuple[int, int, bool]] = []
    while True:
        found = STRING.match(text, at if parts else gap.end())
        if found:
            parts.append((*found.span(found.lastgroup), True))
        else:
            found = BARE.match(text, at)
            if not found or (parts and SEPARATOR.search(found[0])):  # the next assignment starts here
                return parts
            parts.append((*found.span(found.lastgroup), False))
        more = joined.match(text, found.end())
        if not more:
            return parts
        at = more.end()


def assigned_literals(text: str, targets: list[tuple[str, int]]) -> set[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, given each target with the place of its value.

    The most sensitive names go first, and every definition is followed once.
    A name stands for its last definition before the place where it is used, or else for its first.
    """
    scores = {name: name_score(name) for name in {name for name, _ in targets}}
    waiting = sorted((scores[name], i) for i, (name, _) in enumerate(targets) if scores[name])
    if not waiting:
        return set()
    defined: dict[str, list[int]] = {}
    for i, (name, _) in enumerate(targets):
        defined.setdefault(name, []).append(i)
    parts: dict[int, list[tuple[int, int, bool]]] = {}

    def strings(i: int) -> list[tuple[int, int]]:
        return [(s, e) for s, e, quoted in parts[i] if quoted or (text[s:e] not in defined and scrambled(text[s:e]))]

    found: set[tuple[int, int]] = set()
    followed: set[int] = set()
    while waiting:
        score, i = waiting.pop()
        if i in followed:
            continue
        followed.add(i)
        if i not in parts:
            parts[i] = value_parts(text, targets[i][1])
        whole: list[tuple[int, int]] = []
        for start, end, quoted in parts[i]:
            places = None if quoted else defined.get(text[start:end])
            if places is None:
                whole += [(start, end)] if quoted or scrambled(text[start:end]) else []
                continue
            source = places[max(0, bisect_left(places, i) - 1)]
            if source not in parts:
                parts[source] = value_parts(text, targets[source][1])
            whole += strings(source)
            waiting.append((score, source))
        if whole and score * literal_score("".join(text[s:e] for s, e in whole)) >= MIN_SCORE:
            found.update(whole)
    return found


def scan(text: str) -> list[tuple[str, int, int, int]]:
    """Findings as (kind, start, end, start of the secret value), in code points, ordered by start."""
    found: list[tuple[str, int, int, int]] = []
    targets: list[tuple[str, int]] = []
    for start, end in assignment_lines(text):
        found += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text, start, end) if len(m[2]) >= 6]
        targets += [(m["name"], m.end()) for m in TARGET.finditer(text, start, end)]
    literals = assigned_literals(text, targets)
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    covered = sorted((s, e) for _, s, e, _ in found)
    ends, furthest = [], 0
    for _, e in covered:
        furthest = max(furthest, e)
        ends.append(furthest)
    k = 0
    for s, e in sorted(literals):
        while k < len(covered) and covered[k][0] <= s:
            k += 1
        if e > s and not (k and ends[k - 1] >= e):
            found.append(("literal", s, e, s))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def mask(text: str, with_what: str = "[SECRET]") -> str:
    """The text with every secret value replaced; overlapping findings are replaced together."""
    out, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value in scan(text)):
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], with_what]
        at = end
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and its ``findings``: kind, start, end (exclusive) and start of the value."""

    def make():
        return lambda texts: [[[dict(zip(("kind", "start", "end", "value_start"), f)) for f in scan(t)] for t in texts]]

    return map_texts(
        docs, make, "findings array<struct<kind:string,start:int,end:int,value_start:int>>", id_col, text_col
    )


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and its text with the secret values masked (null stays null only as empty text)."""
    return map_texts(docs, lambda: lambda texts: [[mask(t) for t in texts]], f"`{text_col}` string", id_col, text_col)


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the base spans, and all spans as text."""
    found = find_secrets(read_table(spark, root, "documents"))
    base = F.filter("findings", lambda f: f["kind"] != "literal")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","
    )
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
        count("literal").alias("n_literal"),
    )
