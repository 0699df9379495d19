"""Toxicity scores learned from confirmed examples and unlabelled text.

Non-negative positive-unlabelled learning: a linear classifier over the
words a document contains is fitted to confirmed toxic documents and to
documents of unknown label. The risk on clean text is estimated as the risk
on unlabelled text less the share that toxic documents have in it, and is
kept from going below zero, where it would reward over-fitting.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[a-z\x80-\xff]+")

# Most documents of each kind that the classifier is fitted on.
MAX_CONFIRMED = 4_000
MAX_UNLABELLED = 12_000
# A word counts if at least this many and this share of the confirmed
# examples have it, and this many times the share of unlabelled documents.
MIN_EXAMPLES = 5
MIN_SHARE = 0.02
MIN_LIFT = 2.0


def words_of(text: bytes) -> set[bytes]:
    """Distinct lower-cased words of a text."""
    return set(WORD.findall(text.lower()))


def fit_toxicity(examples: list[bytes], unlabelled: list[bytes], prior: float, steps: int = 400,
                 rate: float = 0.05, decay: float = 1e-4) -> dict[str, object]:
    """Word weights and bias from confirmed examples, unlabelled text and the toxic share ``prior``.

    Without examples the model has no words and calls everything clean.
    """
    if not examples or not unlabelled:
        return {"weights": {}, "bias": -1.0}
    # Documents become arrays of word numbers, so each word is held once.
    numbers: dict[bytes, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in sorted(words_of(t))], np.int64)
            for t in (*examples, *unlabelled)]
    toxic = np.arange(len(docs)) < len(examples)
    row, column = np.repeat(np.arange(len(docs)), [len(own) for own in docs]), np.concatenate(docs)
    times, background = (np.bincount(column[toxic[row] == kind], minlength=len(numbers)) for kind in (True, False))
    n_toxic, n_other = len(examples), len(unlabelled)
    useful = (times >= max(MIN_EXAMPLES, MIN_SHARE * n_toxic)) \
        & (times / n_toxic >= MIN_LIFT * background / n_other)
    vocabulary = [w for w, known in zip(numbers, useful) if known]
    row, column = row[useful[column]], (np.cumsum(useful) - 1)[column[useful[column]]]

    theta = np.zeros(len(vocabulary) + 1)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        score = np.bincount(row, theta[column], len(docs)) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        # Logistic loss: log(1 + exp(-score)) for a toxic document, log(1 + exp(score)) for a clean one.
        loss = np.logaddexp(0, score)
        clean_risk = loss[~toxic].mean() - prior * loss[toxic].mean()
        gradient = np.where(toxic, prior * (p - 1) / n_toxic, 0.0)
        clean = np.where(toxic, -prior * p / n_toxic, p / n_other)
        gradient = gradient + clean if clean_risk >= 0 else -clean
        g = np.append(np.bincount(column, gradient[row], len(vocabulary)), gradient.sum())
        g[:-1] += decay * theta[:-1]
        mean, spread = 0.9 * mean + 0.1 * g, 0.999 * spread + 0.001 * g * g
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return {"weights": dict(zip(vocabulary, theta[:-1].tolist())), "bias": float(theta[-1])}


def train_toxicity(docs: DataFrame, text: str = "text", toxic: str = "toxic",
                   key: Column | None = None) -> dict[str, object]:
    """Fit on documents of which some are marked toxic (1), some clean (0) and most not at all.

    The marks give the confirmed examples and the toxic share; clean marks
    are used for nothing else. At most ``MAX_CONFIRMED`` and
    ``MAX_UNLABELLED`` distinct texts are used, those with the smallest
    ``key`` (a hash of the text, unless ``docs`` has one ready); only the
    words they contain reach the driver.
    """
    @F.pandas_udf("binary")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: b" ".join(sorted(words_of(t))))

    known = docs.where(F.col(text).isNotNull())
    share = known.agg(F.avg(F.col(toxic).cast("double"))).first()[0]
    rows = known.select(F.col(text).cast("binary").alias("text"), F.col(toxic).alias("toxic"),
                        (F.xxhash64(F.col(text)) if key is None else key).alias("key"))

    def sample(kind: DataFrame, most: int) -> list[bytes]:
        # The texts are read without their marks, so only the chosen ones are shuffled.
        keys = F.broadcast(kind.select("key").distinct().orderBy("key").limit(most))
        chosen = rows.select("key", "text").join(keys, "key").groupBy("key").agg(F.first("text").alias("text"))
        return [r.words for r in sorted(chosen.select("key", distinct_words("text").alias("words")).collect())]

    return fit_toxicity(sample(rows.where("toxic = 1"), MAX_CONFIRMED), sample(rows, MAX_UNLABELLED),
                        min(max(share or 0.0, 1e-3), 0.999))


def toxicity_score(model: dict[str, object], text: Column, session) -> Column:
    """Score from 0 to 1 for a text column; above 0.5 is toxic. A null text counts as empty."""
    shared = session.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, bias = shared.value["weights"], shared.value["bias"]
        known = weights.keys()
        sums = np.array([sum(weights[w] for w in sorted(words_of(t) & known)) for t in texts], float) + bias
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))
