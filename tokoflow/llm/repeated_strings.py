"""Removal of byte strings that occur earlier in the corpus, by suffix arrays.

A suffix array over all text cannot be built in one place, so equal strings
are first brought together. Every window of ``LENGTH`` bytes has an anchor,
its run of ``ANCHOR`` bytes with the smallest hash, and equal windows have
equal anchors. Only stretches of text whose anchor occurs twice or more are
sent anywhere, each distinct stretch once per group of documents. Where the
stretches around an anchor differ, their suffix array puts equal windows
next to each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .repeats import BASE, LAST, Hashes, ask, bucket_edges, grouped, packed, unpacked
from .suffix_array import suffix_array

LENGTH = 100
ANCHOR = 40
RUN = LENGTH - ANCHOR + 1

# Text sorted at once.
SORTED_BYTES = 200_000

STRETCHES = "bucket long, group long, anchors binary, ids binary, starts binary, windows binary, offsets binary, text binary"
ALL = (1 << RUN) - 1


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Windows that share an anchor: hash of the anchor, first window, number of windows, hash of the stretch, anchor."""
    windows = len(text) - LENGTH + 1
    if windows <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = Hashes(text)
    at = np.arange(len(text) - ANCHOR + 1)
    runs = hashes(at, at + ANCHOR)
    # Smallest hash first, then leftmost: the position fills the lower half.
    least, width = (runs & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1
    while width * 2 <= RUN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = RUN - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(np.append(first, windows))
    # Smallest hashes crowd at the low end; an odd factor spreads them over the buckets again.
    return runs[anchor[first]] * np.uint64(BASE), first, count, hashes(first, first + count + LENGTH - 1), anchor[first]


class Group:
    """The stretches of all documents of a group, in order of document and place."""

    def __init__(self, rows: pd.DataFrame):
        ids = rows["id"].astype("Int64").fillna(LAST).to_numpy(np.int64)
        self.order = np.argsort(ids, kind="stable")
        self.texts = [rows["text"].iloc[i] for i in self.order]
        parts = [stretches(t) for t in self.texts]
        self.anchors, self.first, self.count, self.content, self.at = (
            np.concatenate([p[k] for p in parts]) for k in range(5))
        self.doc = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        self.ids = ids[self.order][self.doc]

    def known(self) -> tuple[np.ndarray, np.ndarray]:
        values, times = np.unique(self.anchors, return_counts=True)
        return values, times > 1

    def shared(self, answers: pd.DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches with a repeated anchor; the first of each distinct one, by anchor; and which one each is."""
        values, inside = self.known()
        shared = inside | unpacked(answers, 0, values, buckets)
        at = np.flatnonzero(shared[np.searchsorted(values, self.anchors)])
        pairs = np.rec.fromarrays([self.anchors[at], self.content[at]], names="anchor,content")
        _, first, which = np.unique(pairs, return_index=True, return_inverse=True)
        return at, at[first], which


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    return size - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


def longest_matches(parts: list[bytes]) -> list[int]:
    """For each string the longest prefix that it shares with another one; neighbours in order have it."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    found = [0] * len(parts)
    for i, j in zip(order, order[1:]):
        size = common(parts[i], parts[j])
        found[i], found[j] = max(found[i], size), size
    return found


def repeated_windows(anchors: np.ndarray, ids: np.ndarray, starts: np.ndarray, offsets: np.ndarray,
                     texts: list[bytes]) -> np.ndarray:
    """For each stretch a bit per window: whether the window occurs in an earlier place.

    Stretches of one anchor are cut to what they share with any other on
    either side of it, as no window reaching further can be in two of them.
    """
    ordered = np.lexsort((starts, ids))
    # Places that are equal, as in repeated rows, are not earlier than each other.
    same = (ids[ordered][1:] == ids[ordered][:-1]) & (starts[ordered][1:] == starts[ordered][:-1])
    rank = np.empty(len(texts), np.int64)
    rank[ordered] = np.cumsum(np.append(0, ~same))[:len(texts)]

    masks = [0] * len(texts)
    by_anchor: dict[int, list[int]] = {}
    for i, anchor in enumerate(anchors.tolist()):
        by_anchor.setdefault(anchor, []).append(i)
    waiting: list[tuple[int, int, bytes]] = []
    seen: set[bytes] = set()
    size = 0
    for own in by_anchor.values():
        if seen:
            mark_repeats(waiting, rank, masks, seen)
            waiting, size, seen = [], 0, set()
        own.sort(key=rank.__getitem__)
        firsts: dict[bytes, int] = {}
        for i in own:
            if rank[i] > rank[firsts.setdefault(texts[i], i)]:
                masks[i] = ALL
        heads = list(firsts.values())
        left = longest_matches([texts[i][:offsets[i]][::-1] for i in heads])
        right = longest_matches([texts[i][offsets[i]:] for i in heads])
        shared: dict[bytes, int] = {}
        for i, before, after in zip(heads, left, right):
            if before + after >= LENGTH:
                start = int(offsets[i]) - before
                text = texts[i][start:start + before + after]
                if text not in shared:
                    shared[text] = i
                    waiting.append((i, start, text))
                    size += len(text)
                    if size > SORTED_BYTES:
                        # More of this anchor may follow, of higher rank: its windows are remembered.
                        mark_repeats(waiting, rank, masks, seen)
                        seen.update(t[k:k + LENGTH] for t in shared for k in range(len(t) - LENGTH + 1))
                        waiting, size = [], 0
                        shared = {text: i}
                elif rank[i] > rank[shared[text]]:
                    masks[i] |= ((1 << (len(text) - LENGTH + 1)) - 1) << start
    mark_repeats(waiting, rank, masks, seen)
    return np.array(masks, np.uint64)


def mark_repeats(chosen: list[tuple[int, int, bytes]], rank: np.ndarray, masks: list[int], seen: set[bytes]) -> None:
    """Set the bits of windows that are in ``seen`` or in a string of smaller rank.

    ``chosen`` holds stretch, first window and string.
    """
    if not chosen:
        return
    # Bytes 254 and 255 do not occur in UTF-8: they end a string and stand for zero.
    line = b"\xfe".join(text.replace(b"\0", b"\xff") for _, _, text in chosen)
    lengths = np.array([len(text) for _, _, text in chosen])
    begin = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(np.arange(len(chosen)), lengths + 1)[:-1]
    inside = np.arange(len(line)) - begin[owner]
    order = np.array(suffix_array(line))
    order = order[inside[order] <= lengths[owner[order]] - LENGTH]
    found = [line[i:i + LENGTH] for i in order.tolist()]
    new = np.fromiter((a != b for a, b in zip(found, found[1:])), bool, len(found) - 1)
    groups = np.flatnonzero(np.append(True, new))
    ranks = rank[np.array([i for i, _, _ in chosen])][owner[order]]
    least = np.repeat(np.minimum.reduceat(ranks, groups), np.diff(np.append(groups, len(order))))
    late = ranks > least
    if seen:
        late |= np.fromiter((text.replace(b"\xff", b"\0") in seen for text in found), bool, len(found))
    for at in order[late].tolist():
        i, start, _ = chosen[owner[at]]
        masks[i] |= 1 << (start + int(inside[at]))


def drop_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the bytes of 100-byte strings that occur earlier.

    Earlier means in a document with a smaller id, or further left in the
    same one; strings may overlap and are judged on the input. Returns the
    id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes, which may cut a character.

    A null text is empty. Documents without an id come last. Rows that share
    an id count as one document and are compared by place only, so repeated
    rows do not take strings from each other. Anchors are compared by 64-bit
    hashes, strings as they are.
    """
    rows, buckets = grouped(docs, doc_id, text)

    def ask_anchors(group: pd.DataFrame) -> pd.DataFrame:
        return packed(Group(group).known()[0], int(group["group"].iloc[0]), buckets)

    def send(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(group):
            own = Group(group)
            _, first, _ = own.shared(answers, buckets)
            filled, edges = bucket_edges(own.anchors[first], buckets)
            for bucket, i, j in zip(filled.tolist(), edges, edges[1:]):
                at = first[i:j]
                out.append((bucket, int(group["group"].iloc[0]), own.anchors[at].tobytes(), own.ids[at].tobytes(),
                            own.first[at].tobytes(), own.count[at].tobytes(), (own.at[at] - own.first[at]).tobytes(), b"".join(
                                own.texts[own.doc[k]][own.first[k]:own.first[k] + own.count[k] + LENGTH - 1]
                                for k in at)))
        return pd.DataFrame(out, columns=["bucket", "group", "anchors", "ids", "starts", "windows", "offsets", "text"])

    def sort(bucket: pd.DataFrame) -> pd.DataFrame:
        anchors = np.frombuffer(b"".join(bucket["anchors"]), np.uint64)
        ids, starts, windows, offsets = (np.frombuffer(b"".join(bucket[c]), np.int64)
                                         for c in ("ids", "starts", "windows", "offsets"))
        line = b"".join(bucket["text"])
        ends = np.cumsum(windows + LENGTH - 1)
        texts = [line[i:j] for i, j in zip((ends - windows - LENGTH + 1).tolist(), ends.tolist())]
        masks = repeated_windows(anchors, ids, starts, offsets, texts)
        sizes = bucket["anchors"].map(len).to_numpy() // 8
        stops = np.cumsum(sizes)
        return pd.DataFrame({"group": bucket["group"], "kind": 1, "bucket": bucket["bucket"],
                             "bits": [masks[e - s:e].tobytes() for s, e in zip(sizes, stops)]})

    def remove(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(group):
            return pd.DataFrame({c: [] for c in ("id", "n_bytes", "n_removed", "n_spans", "kept")})
        own = Group(group)
        at, first, which = own.shared(answers, buckets)
        told = answers[answers["kind"] == 1].sort_values("bucket")
        masks = np.frombuffer(b"".join(told["bits"]), np.uint64)
        # Further copies of a stretch within the group are repeats in whole,
        # unless they are in the very same place of a repeated row.
        head = first[which]
        again = (own.ids[at] != own.ids[head]) | (own.first[at] != own.first[head])
        bits = np.where(again, np.uint64(ALL), masks[which] if len(masks) else np.uint64(0))
        removed, spans, kept = [], [], []
        edge = np.searchsorted(own.doc[at], np.arange(len(own.texts) + 1))
        for text, i, j in zip(own.texts, edge, edge[1:]):
            change = np.zeros(len(text) + 1, np.int64)
            place, window = np.nonzero((bits[i:j, None] >> np.arange(RUN, dtype=np.uint64)) & np.uint64(1))
            valid = window < own.count[at[i:j]][place]
            start = own.first[at[i:j]][place[valid]] + window[valid]
            change[start] += 1
            change[start + LENGTH] -= 1
            gone = np.cumsum(change)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        return pd.DataFrame({"id": group["id"].astype("Int64").to_numpy()[own.order], "n_bytes": [len(t) for t in own.texts],
                             "n_removed": removed, "n_spans": spans, "kept": kept}).astype({"id": "Int64"})

    anchors = ask(rows, ask_anchors, 0)
    sent = rows.groupBy("group").cogroup(anchors.groupBy("group")).applyInPandas(send, STRETCHES)
    repeats = sent.groupBy("bucket").applyInPandas(sort, "group long, kind int, bucket long, bits binary")
    return rows.groupBy("group").cogroup(anchors.unionByName(repeats).groupBy("group")) \
        .applyInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary") \
        .withColumnRenamed("id", doc_id)
