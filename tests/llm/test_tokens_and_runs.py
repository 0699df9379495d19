"""Periodic runs, byte-pair coding and target resampling against plain loops on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tokoflow.llm import jobs
from tokoflow.llm.periodic_runs import find_runs, repeated_words
from tokoflow.llm.target_resampling import resample
from tokoflow.llm.token_codec import encode_documents, load_codec


def runs_by_comparison(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)  # a multiple of a period has the same stretch
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_comparison_of_all_periods():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 50))]
        shortest = rng.choice([2, 5, 12])
        assert find_runs(np.array(words, np.int64), shortest) == runs_by_comparison(words, shortest)


def test_repeated_words_of_odd_texts(spark):
    texts = [None, "", " \n", "one two", "start " + "a b c " * 5 + "a end", "x\t" * 12]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string") \
        .select("id", repeated_words(F.col("text")).alias("found")).orderBy("id").collect()
    assert [len(r.found.runs) for r in rows] == [0, 0, 0, 0, 1, 1]
    assert tuple(rows[4].found.runs[0]) == (1, 16, 3)
    assert [r.found.collapsed for r in rows] == ["", "", "", "one two", "start a b c end", "x"]
    digests = jobs.word_runs(spark.createDataFrame([(1, None), (2, "x " * 12)], "doc_id long, text string"))
    none, all_x = digests.orderBy("doc_id").collect()
    assert none.start is None and none.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert all_x[1:6] == (1, 0, 12, 1, 12_000) and all_x.runs_sha256 == hashlib.sha256(b"0,12,1\n").hexdigest()


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY))


def test_codec_equals_the_library(word_tokenizer):
    codec, rng = load_codec(jobs.vocabulary_path(name=jobs.WORD_VOCABULARY)), random.Random(5)
    alphabets = ["ab", "etaoinshr", "thein'", "aeé한ß中", "!?.<|>/w 1", "\x1c\x85\xa0́e\n", "👨‍👩İΣσς"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for letters in alphabets for _ in range(400)]
    for text in [*texts, "a" * 5000, "x<|endoftext|>y <|endoftext|", "it's'll </w> 's't"]:
        want = word_tokenizer.encode(text, add_special_tokens=False).ids
        found = codec.encode(text)
        assert found.tolist() == want, text
        assert codec.decode(found) == word_tokenizer.decode(want, skip_special_tokens=False)


def test_encoded_documents(spark, word_tokenizer):
    docs = spark.createDataFrame([(1, "Hello there", 5), (1, "Hello there", 5), (None, None, 6), (3, "", 7)],
                                 "doc_id long, text string, ids int")
    rows = encode_documents(docs, jobs.vocabulary_path(name=jobs.WORD_VOCABULARY)).collect()
    ids = np.array(word_tokenizer.encode("hello there").ids, "<u4").tobytes()
    assert sorted((r.doc_id or 0, bytes(r.ids), r.decoded) for r in rows) == \
        [(0, b"", ""), (1, ids, "hello</w> there</w>"), (1, ids, "hello</w> there</w>"), (3, b"", "")]


def drawn_by_loop(docs, target):
    def features(text):
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)

    own, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((own, [text for _, text in docs]), (wanted, target)):
        for text in texts:
            for bucket in features(text)[0]:
                counts[bucket] += 1
    rows = []
    for name, text in docs:
        found, words = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (sum(own) + 10_000) / ((own[b] + 1) * (sum(wanted) + 10_000))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        uniform = (int(hashlib.sha256(f"7:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows.append([name, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None, words])
    able = sorted((row for row in rows if row[5] >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(row[:5]) for row in rows)


def test_resampling_equals_a_loop(spark):
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choice(["Ask", "the", "é", "sum", "of,two", "x1"]) for _ in range(rng.randint(0, 60))))
            for i in range(300)] + [(400, None), (401, "!!")]
    target = ["the sum of two", None, "ask the sum"]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect())) == drawn_by_loop(docs, target)
    assert resample(table.limit(0), table).count() == 0
    assert sorted(map(tuple, resample(table, table.limit(0)).collect())) == drawn_by_loop(docs, [])
