"""Toxicity scores from a string-kernel support vector machine with Nystrom landmarks.

Two words are compared by the character triples they share, in order but with
gaps allowed; each gap lowers a triple's weight. An insult with an inserted,
swapped or missing character therefore stays close to its plain spelling, and
so do words built on the same stem. A text's similarity to a landmark word is
that of its best matching word, wherever it stands in the text. The Nystrom map
turns these similarities into features, on which a linear support vector machine
is trained from labelled texts; its margins are calibrated to probabilities.

Landmarks and weights come from a bounded sample of labelled rows (``sample``);
every row is scored, over its whole text. Null and empty texts get the score of
a text without any match. If the labels hold fewer than two classes, every score
is the share of toxic rows among them (0 without labels). Rows whose label is
null are not trained on; of repeated labels for one id the largest counts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.llm.batches import map_texts, read_table

DECAY = 0.7
#: Offsets of the second and third character of a triple that spans at most five characters.
GAPS = [(a, b) for b in range(2, 5) for a in range(1, b)]
TABLE = 1 << 18
#: Similarities below this are read as no match; the others are cubed.
WEAKEST = 0.45
#: Below UNSURE a match may hide an inserted character; a reading above EXACT is the landmark itself.
UNSURE, EXACT = 0.9, 0.98
REMEMBERED = 800_000
SPACED_OUT = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
JUNK = re.compile(r"[\W_]+")


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed triples (one row per word, -1 where none) and the weight of each column."""
    marked = np.array([f"^{w}$" for w in words])
    codes = marked.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    width = codes.shape[1]
    columns, weights = [], []
    for a, b in GAPS:
        n = width - b
        if n <= 0:
            continue
        first, second, third = codes[:, :n], codes[:, a : a + n], codes[:, b : b + n]
        mixed = ((first * np.uint64(0x9E3779B1) + second) * np.uint64(0x85EBCA77) + third) * np.uint64(0x9E3779B97F4A7C15)
        columns.append(np.where(third > 0, (mixed >> np.uint64(46)).astype(np.int64), -1))
        weights.append(np.full(n, DECAY ** (b - 2)))
    if not columns:
        return np.full((len(words), 1), -1), np.ones(1)
    return np.hstack(columns), np.concatenate(weights)


def by_length(words: list[str]):
    """Words in blocks of similar length, so that one long word does not widen all rows."""
    blocks: dict[int, list[str]] = {}
    for w in words:
        blocks.setdefault(len(w).bit_length() if len(w) > 12 else len(w) // 4, []).append(w)
    for block in blocks.values():
        longest = max(map(len, block)) + 2
        step = max(1, 2_000_000 // (longest * len(GAPS)))
        for i in range(0, len(block), step):
            yield block[i : i + step]


@dataclass
class Landmarks:
    """Landmark words as a table from triple to its weight in each landmark."""

    words: list[str]

    def __post_init__(self):
        hashed, weights = triples(self.words) if self.words else (np.zeros((0, 1), int), np.ones(1))
        self.slots = np.zeros(TABLE, np.int32)
        used = np.unique(hashed[hashed >= 0])
        self.slots[used] = np.arange(1, len(used) + 1)
        self.table = np.zeros((len(used) + 1, len(self.words)))
        for j, row in enumerate(hashed):
            real = row >= 0
            np.add.at(self.table[:, j], self.slots[row[real]], weights[real])
            self.table[:, j] /= np.sqrt((weights[real] ** 2).sum()) or 1.0
        self.most = self.table.max(axis=1, initial=0.0)

    def matches(self, words: list[str]) -> dict[str, np.ndarray]:
        """Similarity to every landmark, for the words that match any.

        A word that comes near a landmark is also read with each character left
        out, in case that one was inserted; such a reading counts a little less.
        """
        found = self.plain_matches(words)
        unsure = [w for w, near in found.items() if 3 < len(w) < 40 and near.max() < UNSURE]
        shorter = {w: {w[:i] + w[i + 1 :] for i in range(len(w))} for w in unsure}
        near = self.plain_matches(list(set().union(*shorter.values())))
        for w, readings in shorter.items():
            for r in readings & near.keys():
                exact = np.where(near[r] > EXACT, near[r] * 0.9, 0.0)
                found[w] = np.maximum(found[w], exact)
        return found

    def plain_matches(self, words: list[str]) -> dict[str, np.ndarray]:
        """Similarity to every landmark of the words as they stand."""
        found = {}
        for block in by_length(words):
            hashed, weights = triples(block)
            real = hashed >= 0
            norm = np.sqrt((real * weights**2).sum(axis=1))
            norm[norm == 0] = 1.0
            slots = np.where(real, self.slots[hashed], 0)
            bound = (self.most[slots] * weights).sum(axis=1) / norm
            for i in np.flatnonzero(bound >= WEAKEST):
                near = weights @ self.table[slots[i]] / norm[i]
                near = np.where(near >= WEAKEST, np.minimum(near, 1.0) ** 3, 0.0)
                if near.any():
                    found[block[i]] = near
        return found


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, with letters that were spaced out joined again."""
    lower = text.lower()
    found = set(lower.split())
    found.update(m[0].replace(" ", "") for m in SPACED_OUT.finditer(lower))
    return found


class Reader:
    """Similarities of whole texts to the landmarks; words already compared are remembered."""

    def __init__(self, landmarks: Landmarks):
        self.landmarks, self.quiet, self.active = landmarks, set(), {}

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.landmarks.words)))
        for start in range(0, len(texts), 200):
            held = [words_of(t) for t in texts[start : start + 200]]
            if len(self.quiet) > REMEMBERED:
                self.quiet.clear()
            new = set().union(*held) - self.quiet - self.active.keys()
            plain = {w: JUNK.sub("", w) for w in new}
            near = self.landmarks.matches(list({p for p in plain.values() if len(p) > 2}))
            loud = {w: near[p] for w, p in plain.items() if p in near}
            self.active.update(loud)
            self.quiet |= new - loud.keys()
            for i, words in enumerate(held, start):
                for w in words & self.active.keys():
                    np.maximum(out[i], self.active[w], out=out[i])
        return out


def fit_margin(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights (the last is the intercept) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1]) / penalty
    ridge[-1, -1] = 1e-6
    share = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9))
    w, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(steps):
        part = x[inside] * share[inside, None]
        w = np.linalg.solve(part.T @ x[inside] + ridge, part.T @ y[inside])
        now = y * (x @ w) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return w


def fit_probability(margin: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slope and intercept that map margins to probabilities, by logistic regression on smoothed targets."""
    n1, n0 = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.column_stack([margin, np.ones_like(margin)]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        w = w - np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    """Landmark words, the weight of each similarity, and the calibration; ``share`` alone where nothing was learnt."""

    words: list[str]
    weights: np.ndarray
    intercept: float
    share: float | None = None

    def scorer(self):
        """A function from texts to probabilities."""
        if self.share is not None:
            return lambda texts: np.full(len(texts), self.share)
        read = Reader(Landmarks(self.words))
        return lambda texts: 1 / (1 + np.exp(-np.clip(read(texts) @ self.weights + self.intercept, -30, 30)))


def choose_landmarks(counts: DataFrame, toxic: int, clean: int, most: int) -> list[str]:
    """The words most typical of toxic rows, leaving out those much like one already chosen."""
    seen = F.col("toxic") + F.col("clean")
    expected = seen * (toxic / (toxic + clean))
    ranked = (
        counts.where(F.length("word") > 2)
        .withColumn("z", (F.col("toxic") - expected) / F.sqrt(expected + 1))
        .where("z > 0")
        .orderBy(F.desc("z"), "word")
        .limit(most * 20)
        .collect()
    )
    chosen: list[str] = []
    for row in ranked:
        if len(chosen) == most:
            break
        near = Landmarks(chosen).matches([row["word"]]) if chosen else {}
        if not near or near[row["word"]].max() < 0.5:
            chosen.append(row["word"])
    return chosen


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 12_000,
    landmarks: int = 96,
) -> ToxicityModel:
    """Learn from at most ``sample`` labelled rows, chosen by a hash of the id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # At most ``sample`` ids and labels are broadcast.
    texts = texts.join(F.broadcast(known), "id").select(F.struct("id", "label").alias("key"), "text")

    def words():
        return lambda texts: [[list({p for w in words_of(t) if len(p := JUNK.sub("", w)) > 2}) for t in texts]]

    found = map_texts(texts, words, "words array<string>", "key").select(F.col("key.label").alias("label"), "words")
    totals = {r["label"]: r["count"] for r in texts.groupBy("key.label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel([], np.zeros(0), 0.0, share=float(toxic > 0))
    counts = found.select("label", F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).where("toxic > 1 or clean = 0")
    chosen = choose_landmarks(counts, toxic, clean, landmarks)
    if not chosen:
        return ToxicityModel([], np.zeros(0), 0.0, share=toxic / (toxic + clean))

    def similarities():
        read = Reader(Landmarks(chosen))
        return lambda texts: [read(texts).tolist()]

    rows = map_texts(texts, similarities, "near array<double>", "key").select("key.id", "key.label", "near").collect()
    rows.sort(key=lambda r: r["id"])
    near, label = np.array([r["near"] for r in rows]), np.array([r["label"] for r in rows]) == 1
    own = Landmarks(chosen).matches([JUNK.sub("", w) for w in chosen])
    kernel = np.array([own[w] for w in chosen])
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    kept = values > 1e-3 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    w = fit_margin(near @ whiten, np.where(label, 1.0, -1.0))
    weights, intercept = whiten @ w[:-1], w[-1]
    slope, offset = fit_probability(near @ weights + intercept, label)
    return ToxicityModel(chosen, weights * slope, float(intercept * slope + offset))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and its toxicity ``score``, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scorer = shared.value.scorer()
        return lambda texts: [scorer(texts)]

    return map_texts(docs, make, "score double", id_col, text_col)


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept out of training: one id in five, by its CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model trained on the labels outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
