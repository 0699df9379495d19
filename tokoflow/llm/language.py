"""Language identification by prediction by partial matching.

For every language a context tree of order two (what follows two letters,
one letter, or anything) is counted over all labelled text. Scoring freezes
the counts and gives a text the exact number of bits each tree needs to
code it: a symbol not seen in a context costs an escape to the next shorter
one, where symbols the longer context has seen are excluded. The shortest
code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Symbols are the bytes of a text with ASCII letters lower-cased; all other
# ASCII bytes are one gap symbol, 0, and a run of gaps is one gap.
SYMBOLS = 155
FOLD = np.zeros(256, np.int32)
FOLD[ord("a"):ord("z") + 1] = FOLD[ord("A"):ord("Z") + 1] = np.arange(1, 27)
FOLD[128:] = np.arange(27, SYMBOLS)

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
COUNTED_BYTES = 1 << 20


def symbols(text: bytes) -> np.ndarray:
    """Symbols of ``text`` between gaps, two of them in front as the first context."""
    found = FOLD[np.frombuffer(b"  " + text + b" ", np.uint8)]
    keep = (found != 0) | (np.concatenate(([1], found[:-1])) != 0)
    return np.concatenate((np.zeros(1, np.int32), found[keep]))


def count_contexts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each triple of symbols occurs in each language: ``lang``, ``triple``, ``times``."""
    def triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                waiting: list[np.ndarray] = []
                for last, content in zip([*[False] * (len(texts) - 1), True], texts):
                    s = symbols(content)
                    waiting.append((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:])
                    if last or sum(map(len, waiting)) > COUNTED_BYTES:
                        codes, times = np.unique(np.concatenate(waiting), return_counts=True)
                        waiting = []
                        yield pd.DataFrame({"lang": language, "triple": codes, "times": times})

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text")).dropna()
    return rows.mapInPandas(triples, "lang string, triple int, times long") \
        .groupBy("lang", "triple").agg(F.sum("times").alias("times"))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each pair of symbols, from counts of triples (A, A, A)."""
    pairs = counts.sum(0)
    singles = pairs.sum(0)
    out = np.empty(counts.shape, np.float32)
    for first, triples in enumerate(counts):
        probability, escape = np.zeros(triples.shape), np.ones((len(triples), 1))
        seen = np.zeros(triples.shape, bool)
        for level in (triples, pairs, np.broadcast_to(singles, triples.shape)):
            usable = np.where(seen, 0, level)
            total, kinds = usable.sum(1, keepdims=True), (usable > 0).sum(1, keepdims=True)
            scale = escape / np.maximum(total + kinds, 1)
            probability += scale * usable
            escape = np.where(kinds > 0, scale * kinds, escape)
            seen |= usable > 0
        unseen = (~seen).sum(1, keepdims=True)
        out[first] = -np.log2(np.where(seen, probability, escape / np.maximum(unseen, 1)))
    return out


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Code lengths per language, from all rows with a text and a language.

    What reaches the driver is one count per language and triple of symbols
    that occur, whatever the number of documents. Symbols never seen in
    training share one place in the tables.
    """
    rows = count_contexts(docs, text, lang).toPandas()
    names = sorted(rows["lang"].unique())
    parts = np.stack(np.unravel_index(rows["triple"].to_numpy(np.int64), (SYMBOLS,) * 3))
    known = np.union1d(np.unique(parts), [0])
    places = np.full(SYMBOLS, len(known), np.int32)
    places[known] = np.arange(len(known))
    size = len(known) + 1
    table = np.empty((size ** 3, len(names)), np.float32)
    for at, name in enumerate(names):
        own = (rows["lang"] == name).to_numpy()
        counts = np.zeros((size,) * 3)
        counts[tuple(places[parts[:, own]])] = rows["times"].to_numpy()[own]
        table[:, at] = code_lengths(counts).ravel()
    return {"names": names, "places": places[FOLD], "size": size, "table": table}


def text_bits(model: dict, text: bytes) -> np.ndarray:
    """Bits that each language's tree needs for ``text``."""
    found = np.frombuffer(b"  " + text + b" ", np.uint8)
    folded = FOLD[found]
    keep = (folded != 0) | (np.concatenate(([1], folded[:-1])) != 0)
    s = np.concatenate((np.zeros(1, np.int32), model["places"][found[keep]]))
    codes = (s[:-2] * model["size"] + s[1:-1]) * model["size"] + s[2:]
    blocks = range(0, len(codes), COUNTED_BYTES)
    return sum(model["table"][codes[b:b + COUNTED_BYTES]].sum(0, dtype=np.float64) for b in blocks)


def predict_language(model: dict, text: Column, session) -> Column:
    """Struct ``lang_pred``, ``score`` for a text column.

    ``score`` is the posterior probability of the language, all languages
    being equally likely beforehand. A null text, a text without a letter and
    any text under a model without languages is ``und`` with score 0.
    """
    shared = session.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for content in texts:
            if not content or not known["names"] or not LETTER.search(content):
                rows.append((UNKNOWN, 0.0))
                continue
            bits = text_bits(known, content.encode())
            best = int(bits.argmin())
            rows.append((known["names"][best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)
