"""Removal of repeated passages and strings against plain loops over every window."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tokoflow.llm import repeated_strings
from tokoflow.llm.repeated_strings import drop_repeated_strings
from tokoflow.llm.repeats import packed, unpacked
from tokoflow.llm.substrings import drop_repeated_passages
from tokoflow.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, kept string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages at odd places, a periodic text, a copy, empty and null texts."""
    rng = random.Random(3)
    words = ["ab", "ça", "de", "x", "yz", "lorem", "\0", "Q"]
    shared = [" ".join(rng.choices(words, k=60)) for _ in range(3)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) + " " + rng.choice(shared)[rng.randint(0, 40):]
             + "\n" + " ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(40)]
    texts += [texts[5], "na " * 150, "na " * 90, "", None, " \t\n", "word"]
    return [(i * 3 - 20, t, None) for i, t in enumerate(texts)]


def test_suffix_array_of_any_bytes():
    @settings(max_examples=300, deadline=None)
    @given(st.text("abc", max_size=60))
    def check(text):
        line = text.encode()
        assert suffix_array(line) == sorted(range(len(line)), key=lambda i: line[i:])
    check()


@pytest.mark.parametrize("sorted_bytes", [300, 200_000])
def test_repeated_strings(spark, rows, monkeypatch, sorted_bytes):
    from tokoflow.llm.repeated_strings import LENGTH
    monkeypatch.setattr(repeated_strings, "SORTED_BYTES", sorted_bytes)
    seen, want = set(), {}
    for doc_id, text, _ in sorted(rows):
        line = (text or "").encode()
        gone = bytearray(len(line))
        for i in range(len(line) - LENGTH + 1):
            if line[i:i + LENGTH] in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(line[i:i + LENGTH])
        want[doc_id] = (len(line), sum(gone), bytes(b for b, g in zip(line, gone) if not g))
    found = drop_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == want


def test_hot_anchor_in_blocks(monkeypatch):
    """A string shared by many stretches gives the same bits however little is sorted at once."""
    rng = random.Random(5)
    core = "".join(rng.choices("abcdef", k=110))
    texts = [("".join(rng.choices("ab", k=10)) + core + "".join(rng.choices("ab", k=10))).encode() for _ in range(60)]
    args = (np.zeros(60, np.uint64), np.arange(60), np.zeros(60, np.int64), np.full(60, 40), texts)
    whole = repeated_strings.repeated_windows(*args)
    monkeypatch.setattr(repeated_strings, "SORTED_BYTES", 500)
    assert (repeated_strings.repeated_windows(*args) == whole).all() and whole.any()


def test_questions_follow_the_text_and_not_the_number_of_groups():
    """A hash goes to one bucket, its answer comes back to it, and empty buckets cost nothing."""
    hashes = np.unique(np.random.default_rng(4).integers(0, 2 ** 64, 500, np.uint64))
    for buckets in (2, 40, 10 ** 9):
        asked = packed(hashes, 7, buckets)
        assert len(asked) <= min(buckets, len(hashes)) and asked["bucket"].is_monotonic_increasing
        assert b"".join(asked["hashes"]) == hashes.tobytes() and asked["bucket"].between(0, buckets - 1).all()
        odd = [np.packbits(np.frombuffer(h, np.uint64) % 2 == 1).tobytes() for h in asked["hashes"]]
        answers = asked.assign(kind=0, bits=odd)[::-1]
        assert (unpacked(answers, 0, hashes, buckets) == (hashes % 2 == 1)).all()


def test_repeated_passages(spark, rows):
    first, want = {}, {}
    for doc_id, text, _ in sorted(rows):
        words = (text or "").encode().split()
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc_id)
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        want[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want


@pytest.mark.parametrize("operator", [drop_repeated_strings, drop_repeated_passages])
def test_no_rows_and_no_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    found = operator(spark.createDataFrame([(None, text, None), (None, text, None), (1, text, None)], SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.n_removed > 0) for r in found) == [(False, False), (True, True), (True, True)]
