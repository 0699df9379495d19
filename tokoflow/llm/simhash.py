"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..operators.components import connected_components
from .hamming import hamming_links

SHINGLE_WORDS = 3
MAX_BITS = 3


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the word shingles of ``text``.

    ASCII letters are lower-cased and words are runs without ASCII white
    space. A bit is set when more than half of the shingles' XXH64 hashes
    have it. A text shorter than a shingle is one shingle; a text without
    words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], 42) for i, j in zip(starts.tolist(), ends[size - 1:].tolist())),
                         np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 65_536):
        some = hashes[block:block + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicate_groups(docs: DataFrame, ids: Sequence[str] = ("doc_id",), text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it is in.

    Returns the ``ids`` columns, ``fingerprint`` (long) and ``group``: the
    fingerprint-level component, named by the smallest ids (a struct) among
    its documents. Fingerprints that differ in at most ``max_bits`` bits are
    linked, and groups are the connected components of those links.

    Equal fingerprints are one node, however many documents share them. A
    null text has no words and so fingerprint zero; repeated rows are kept
    and share a group; ids that are null sort last, so they name a group
    only if all of its ids are null. An empty table gives an empty result.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))

    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    marked = materialize(docs.select(*ids, fingerprint(content).alias("fingerprint")), "fingerprints")
    name = F.struct(*[f(i) for i in ids for f in (lambda c: F.col(c).isNull().alias(f"{c}_null"), F.col)])
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min(name).alias("first")), "nodes")
    labels = connected_components(hamming_links(nodes, max_bits))
    labelled = nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("label", F.coalesce("label", "fingerprint"))
    firsts = labelled.groupBy("label").agg(F.min("first").alias("group"))
    groups = labelled.select("fingerprint", "label").join(firsts, "label") \
        .select("fingerprint", F.struct(*[F.col(f"group.{i}") for i in ids]).alias("group"))
    return marked.join(groups, "fingerprint").select(*ids, "fingerprint", "group")
