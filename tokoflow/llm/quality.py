"""Document quality by attention over passages.

A document is a bag of passages and only the bag has a label. Each passage
is encoded from how its text is written; gated attention, learned from the
document labels, weighs the passages, and the weighted sum is scored. One
page of junk in a long document can thus decide, or be outweighed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
# Most distinct labelled texts that the network is fitted on, and most passages of each.
MAX_TRAINING = 6_000
MAX_PASSAGES = 100

# Classes of bytes: lower case, upper case, digits, space, sentence marks,
# other marks, bytes of non-ASCII letters.
CLASSES = 7
CLASS = np.full(256, 5, np.int64)
CLASS[ord("a"):ord("z") + 1], CLASS[ord("A"):ord("Z") + 1], CLASS[ord("0"):ord("9") + 1] = 0, 1, 2
CLASS[32], CLASS[128:] = 3, 6
CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 4
FEATURES = CLASSES * CLASSES + 4


def passages(text: bytes) -> np.ndarray:
    """Feature rows of a text's passages, one row for a text without words.

    Shares of neighbouring byte classes, repeated and distinct words, word
    length and passage length.
    """
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES))
    number = -(-len(words) // PASSAGE_WORDS)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.arange(len(words)) // PASSAGE_WORDS
    kinds = CLASS[np.frombuffer(b" " + b" ".join(words), np.uint8)]
    codes = np.repeat(owner, lengths)[1:] * CLASSES ** 2 + kinds[:-1] * CLASSES + kinds[1:]
    pairs = np.bincount(codes, minlength=number * CLASSES ** 2).reshape(number, -1)
    size = np.bincount(owner)
    same = np.fromiter((a == b for a, b in zip(words, words[1:])), bool, len(words) - 1)
    repeated = np.bincount(owner[1:], same, number) / size
    distinct = [len(set(words[i:i + PASSAGE_WORDS])) for i in range(0, len(words), PASSAGE_WORDS)] / size
    return np.column_stack((pairs / np.maximum(pairs.sum(1, keepdims=True), 1), repeated, distinct,
                            np.minimum(np.bincount(owner, lengths) / size, 50) / 10, size / PASSAGE_WORDS))


def forward(net: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Document scores; ``starts`` are the first passages of the documents in ``x``."""
    h = np.tanh((x - net["mean"]) / net["scale"] @ net["encode"] + net["shift"])
    t, s = np.tanh(h @ net["look"]), 1 / (1 + np.exp(-h @ net["gate"]))
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    weight = np.exp(np.clip(t * s @ net["attend"], -30, 30))
    weight /= np.add.reduceat(weight, starts)[owner]
    z = np.add.reduceat(weight[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ net["judge"] + net["bias"], -30, 30)))
    return {"h": h, "t": t, "s": s, "owner": owner, "weight": weight, "z": z, "p": p}


def fit_quality(bags: list[np.ndarray], labels: np.ndarray, steps: int = 300, rate: float = 0.02,
                width: int = 12, decay: float = 1e-4) -> dict[str, np.ndarray]:
    """Fit encoder, gated attention and judge together on labelled bags of passages."""
    x = np.concatenate(bags)
    sizes = np.array([len(b) for b in bags])
    starts = np.cumsum(sizes) - sizes
    rng = np.random.default_rng(7)
    net = {"mean": x.mean(0), "scale": x.std(0) + 0.02,
           "encode": rng.normal(0, FEATURES ** -0.5, (FEATURES, width)), "shift": np.zeros(width),
           "look": rng.normal(0, 0.3, (width, 8)), "gate": rng.normal(0, 0.3, (width, 8)),
           "attend": rng.normal(0, 0.3, 8), "judge": rng.normal(0, 0.3, width), "bias": np.zeros(1)}
    scaled = (x - net["mean"]) / net["scale"]
    learned = [k for k in net if k not in ("mean", "scale")]
    first, second = ({k: np.zeros_like(net[k]) for k in learned} for _ in range(2))
    for step in range(1, steps + 1):
        f = forward(net, x, starts)
        error = (f["p"] - labels) / len(bags)
        dz = error[:, None] * net["judge"]
        dh = f["weight"][:, None] * dz[f["owner"]]
        pull = (dz[f["owner"]] * f["h"]).sum(1)
        da = f["weight"] * (pull - np.add.reduceat(f["weight"] * pull, starts)[f["owner"]])
        dts = da[:, None] * net["attend"]
        dlook, dgate = dts * f["s"] * (1 - f["t"] ** 2), dts * f["t"] * f["s"] * (1 - f["s"])
        dh += dlook @ net["look"].T + dgate @ net["gate"].T
        dpre = dh * (1 - f["h"] ** 2)
        gradient = {"encode": scaled.T @ dpre, "shift": dpre.sum(0), "look": f["h"].T @ dlook,
                    "gate": f["h"].T @ dgate, "attend": (f["t"] * f["s"]).T @ da,
                    "judge": f["z"].T @ error, "bias": error.sum(keepdims=True)}
        for k in learned:
            g = gradient[k] + decay * net[k]
            first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
            net[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return net


def train_quality(docs: DataFrame, text: str = "text", quality: str = "quality",
                  key: Column | None = None) -> dict[str, np.ndarray] | None:
    """Fit on rows with a text and a quality mark of 0 or 1.

    At most ``MAX_TRAINING`` distinct texts are used, those with the smallest
    ``key`` (a hash of the text, unless ``docs`` has one ready), with at most
    ``MAX_PASSAGES`` passages each, evenly spaced. A text marked both ways
    counts once for each. Passages are encoded where they lie and only the
    features reach the driver. Without any labelled text there is no model (None).
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        found = texts.map(passages)
        return found.map(lambda p: p[::-(-len(p) // MAX_PASSAGES)].astype(np.float32).tobytes())

    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(text).cast("binary").alias("text"), F.col(quality).alias("label"),
        (F.xxhash64(F.col(text)) if key is None else key).alias("key"))
    marks = sorted(map(tuple, rows.where(F.col("label").isin(0, 1)).groupBy("key")
                       .agg(F.sort_array(F.collect_set("label")).alias("labels"))
                       .orderBy("key").limit(MAX_TRAINING).collect()))
    if not marks:
        return None
    # The texts are read without their marks, so only the chosen ones are shuffled.
    keys = docs.sparkSession.createDataFrame([(k,) for k, _ in marks], "key long")
    chosen = rows.select("key", "text").join(F.broadcast(keys), "key").groupBy("key").agg(F.first("text").alias("text"))
    bags = {r.key: np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES).astype(float)
            for r in chosen.select("key", encode("text").alias("bag")).collect()}
    pairs = [(bags[k], label) for k, labels in marks for label in labels]
    return fit_quality([bag for bag, _ in pairs], np.array([label for _, label in pairs], float))


def quality_score(net: dict[str, np.ndarray] | None, text: Column, session) -> Column:
    """Score from 0 (junk) to 1 (good) for a text column.

    A null text counts as empty. Without a model every document scores 1, so
    that nothing is rejected for want of labels.
    """
    shared = session.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        if known is None:
            return pd.Series(np.ones(len(texts)))
        return pd.Series([float(forward(known, passages(t), np.zeros(1, np.int64))["p"][0]) for t in texts], dtype=float)

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))
