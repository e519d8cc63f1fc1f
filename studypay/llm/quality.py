"""Text quality by attention-based multiple-instance learning.

Only whole documents carry labels, but junk often fills a few passages of an
otherwise clean text. So every document is a bag of passages. Each passage is
encoded from how its characters follow one another (letters, capitals, digits,
marks, spaces), how much its words repeat and how long they are. A gated attention
layer, learnt from document labels alone, weighs the passages, and their weighted
mean is scored. Nothing depends on a language's words.

The network is fitted on the driver from at most ``sample`` labelled documents and
``passages`` passages; every document is scored, over its whole text. Null and
empty texts are one empty passage and get the score the network gives that. If the
labels hold fewer than two classes, every score is the share of good rows among
them (0 without labels). Rows whose label is null are not trained on; of repeated
labels for one id the largest counts. Repeated rows are scored alike, and an empty
table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypay.llm.batches import map_texts, read_table

#: Words per passage.
PASSAGE = 64
#: Characters turned into arrays at a time; longer texts are read in pieces.
PIECE = 500_000
#: Characters of each class; bytes in none of them are the last two: other ASCII, and parts of other letters.
CLASSES = (
    b" \t\x0b\x0c\r", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
    b".,;:?", b"!", b"'\"()-", b"|",
)
KINDS = len(CLASSES) + 2
CLASS_OF = np.full(256, KINDS - 2, np.int64)
CLASS_OF[128:] = KINDS - 1
for _kind, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _kind
FEATURES = KINDS * KINDS + 4
HIDDEN, GATE = 24, 12
#: Odd multipliers that hash a word from its bytes and their places.
PLACE = np.random.default_rng(1).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
LETTER = np.random.default_rng(2).integers(1, 1 << 63, 256, np.uint64)


def pieces(text: str) -> list[str]:
    """A text in parts of at most ``PIECE`` characters, cut at spaces where there are any."""
    out, start = [], 0
    while len(text) - start > PIECE:
        cut = text.rfind(" ", start + 1, start + PIECE)
        cut = start + PIECE if cut < 0 else cut
        out.append(text[start:cut])
        start = cut
    return [*out, text[start:]]


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and how many passages each text has (one at least)."""
    raw = [t.encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    kinds = CLASS_OF[data]
    sizes = np.array([len(r) for r in raw])
    text_at = np.cumsum(sizes) - sizes
    solid = kinds > 1
    first = solid & ~np.concatenate([[False], solid[:-1]])
    opens = np.flatnonzero(first)
    # Every text opens a passage, and so does every 64th word after its first.
    owner = np.searchsorted(text_at, opens, side="right") - 1
    number = np.arange(len(opens)) - np.searchsorted(opens, text_at)[owner]
    starts = np.union1d(text_at, opens[(number > 0) & (number % PASSAGE == 0)])
    counts = np.diff(np.append(np.searchsorted(starts, text_at), len(starts)))
    lengths = np.diff(np.append(starts, len(data)))
    passage = np.repeat(np.arange(len(starts)), lengths)
    follows = np.bincount((passage[:-1] * KINDS + kinds[:-1]) * KINDS + kinds[1:], minlength=len(starts) * KINDS * KINDS)
    out = np.zeros((len(starts), FEATURES), np.float32)
    out[:, : KINDS * KINDS] = np.sqrt(follows.reshape(len(starts), -1) / lengths[:, None])
    if len(opens):
        # Place of every byte in its word; spaces count from the word before and are left out below.
        place = np.arange(len(data)) - opens[np.cumsum(first) - 1]
        letters = np.where(solid, LETTER[data] * PLACE[place & 63], np.uint64(0))
        word = np.add.reduceat(letters, opens)
        mine = passage[opens]
        words = np.bincount(mine, minlength=len(starts))
        order = np.lexsort((word, mine))
        new = np.ones(len(order), bool)
        new[1:] = (word[order][1:] != word[order][:-1]) | (mine[order][1:] != mine[order][:-1])
        distinct = np.bincount(mine[order][new], minlength=len(starts))
        again = np.bincount(mine[1:][(word[1:] == word[:-1]) & (mine[1:] == mine[:-1])], minlength=len(starts))
        some = np.maximum(words, 1)
        out[:, -4] = distinct / some
        out[:, -3] = again / some
        out[:, -2] = np.log1p(lengths / some)
        out[:, -1] = np.log1p(words)
    return out, counts


def bags(texts: list[str]) -> list[np.ndarray]:
    """The encoded passages of every text."""
    parts = [pieces(t) for t in texts]
    flat = [p for ps in parts for p in ps]
    found, start = [], 0
    while start < len(flat):
        end, held = start, 0
        while end < len(flat) and (end == start or held + len(flat[end]) <= PIECE):
            held, end = held + len(flat[end]), end + 1
        features, counts = encode_passages(flat[start:end])
        found += np.split(features, np.cumsum(counts)[:-1])
        start = end
    out, at = [], 0
    for ps in parts:
        out.append(found[at] if len(ps) == 1 else np.concatenate(found[at : at + len(ps)]))
        at += len(ps)
    return out


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the network and the scale of its inputs; ``share`` alone where nothing was learnt."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    share: float | None = None

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for scaled passages ``x``; bag ``i`` begins at ``starts[i]``."""
        w, sizes = self.weights, np.diff(np.append(starts, len(x)))
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), squash(hidden @ w["gate"])
        pull = (content * gate) @ w["attend"]
        pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, starts), sizes))
        share = pull / np.repeat(np.add.reduceat(pull, starts), sizes)
        whole = np.add.reduceat(share[:, None] * hidden, starts)
        score = squash(whole @ w["score"] + w["score_bias"])
        return {"hidden": hidden, "content": content, "gate": gate, "share": share, "whole": whole, "score": score}

    def scorer(self):
        """A function from texts to scores."""
        if self.share is not None:
            return lambda texts: np.full(len(texts), self.share)

        def scores(texts):
            out = []
            for start in range(0, len(texts), 500):
                held = bags(texts[start : start + 500])
                x = (np.concatenate(held) - self.mean) / self.spread
                sizes = np.array([len(b) for b in held])
                out.append(self.forward(x, np.cumsum(sizes) - sizes)["score"])
            return np.concatenate(out) if out else np.zeros(0)

        return scores


def gradients(model: QualityModel, x: np.ndarray, starts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss for every weight."""
    w, f = model.weights, model.forward(x, starts)
    sizes = np.diff(np.append(starts, len(x)))
    off = (f["score"] - good) / len(good)
    whole = np.repeat(np.outer(off, w["score"]), sizes, axis=0)
    hidden = f["share"][:, None] * whole
    value = (f["hidden"] * whole).sum(axis=1)
    pull = f["share"] * (value - np.repeat(np.add.reduceat(f["share"] * value, starts), sizes))
    joint = np.outer(pull, w["attend"])
    content = joint * f["gate"] * (1 - f["content"] ** 2)
    gate = joint * f["content"] * f["gate"] * (1 - f["gate"])
    hidden = (hidden + content @ w["content"].T + gate @ w["gate"].T) * (1 - f["hidden"] ** 2)
    return {
        "encode": x.T @ hidden, "encode_bias": hidden.sum(axis=0), "content": f["hidden"].T @ content,
        "gate": f["hidden"].T @ gate, "attend": (f["content"] * f["gate"]).T @ pull,
        "score": f["whole"].T @ off, "score_bias": off.sum(),
    }


def fit(held: list[np.ndarray], good: np.ndarray, rounds: int = 40, rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """Train the network on bags of passages, by Adam on shuffled batches of bags; the seed is fixed."""
    rng = np.random.default_rng(0)
    every = np.concatenate(held)
    mean, spread = every.mean(axis=0), np.maximum(every.std(axis=0), 1e-2)
    held = [(b - mean) / spread for b in held]
    shapes = {"encode": (FEATURES, HIDDEN), "content": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "score": (HIDDEN,)}
    weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
    weights |= {"encode_bias": np.zeros(HIDDEN), "score_bias": np.zeros(())}
    model = QualityModel(weights, mean, spread)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for turn in range(rounds):
        order = rng.permutation(len(held))
        for some in np.array_split(order, max(1, len(held) // 128)):
            step += 1
            sizes = np.array([len(held[i]) for i in some])
            slope = gradients(model, np.concatenate([held[i] for i in some]), np.cumsum(sizes) - sizes, good[some])
            pace = rate * (1 - turn / rounds)
            for k, g in slope.items():
                g = g + decay * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] = weights[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 6_000,
    passages: int = 100_000,
) -> QualityModel:
    """Learn from labelled documents in the order of a hash of their ids, up to both limits."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # At most ``sample`` ids and labels are broadcast.
    texts = texts.join(F.broadcast(known), "id").select(F.struct("id", "label").alias("key"), "text")

    def encoded():
        def run(texts):
            held = bags(texts)
            return [[len(b) for b in held], [b.tobytes() for b in held]]

        return run

    # At most ``sample`` rows meet in this window.
    order = Window.orderBy(F.xxhash64("key.id"), "key.id", "features")
    rows = map_texts(texts, encoded, "size long, features binary", "key")
    rows = rows.withColumn("total", F.sum("size").over(order)).where(F.col("total") <= passages)
    rows = sorted(rows.select("key.label", "total", "features").collect(), key=lambda r: r["total"])
    good = np.array([r["label"] == 1 for r in rows], float)
    if not len(rows) or good.min() == good.max():
        return QualityModel({}, share=float(good.mean()) if len(rows) else 0.0)
    return fit([np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows], good)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and its quality ``score``, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scores = shared.value.scorer()
        return lambda texts: [scores(texts)]

    return map_texts(docs, make, "score double", id_col, text_col)


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept out of training: one id in five, by its CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model trained on the labels outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
