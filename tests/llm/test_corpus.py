"""Corpus operators on small made-up rows, odd ones included, against plain loops."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tokoflow.llm import jobs
from tokoflow.llm.benchmark_overlap import benchmark_overlap
from tokoflow.operators.components import connected_components
from tokoflow.llm.hamming import hamming_links
from tokoflow.llm.language import predict_language, train_language_model
from tokoflow.llm.line_templates import drop_recurring_lines
from tokoflow.llm.neighbours import nearest_neighbours
from tokoflow.llm.packing import pack_documents, pack_pieces
from tokoflow.llm.quality import quality_score, train_quality
from tokoflow.llm.simhash import near_duplicate_groups, simhash
from tokoflow.llm.toxicity import toxicity_score, train_toxicity

DOCS = "doc_id long, text string, row string, leaf int"


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 0), (200, 201)]
    want = components({n for link in links for n in link}, links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    found = {r.node: r.label for r in rows}
    assert set(found) == {n for a, b in links if a != b for n in (a, b)}
    assert len({(found[n], want[n]) for n in found}) == len(set(found.values())) == 3


def test_hamming_links_span_all_near_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 60, np.uint64)
    near = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (12, 2))]
    values = sorted({int(c) for c in centres} | set(near))
    pairs = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in hamming_links(spark.createDataFrame(signed, "fingerprint long"), 3).collect()]
    assert components(values, links) == components(values, pairs)


def test_near_duplicates(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "a", 1), (3, text + " end", "b", 2), (9, "", "c", 3), (8, None, "d", 4), (None, text, "e", 5),
            (5, text, "a", 1), (7, "something else entirely", "f", 6)]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.group.doc_id) for r in found) == [(0, 3), (3, 3), (5, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    assert simhash(b" \n") == 0 and simhash(b"A b") == simhash(b"a  B")


def test_packing(spark):
    texts = ["", None, "one", "two words", "long text " * 900, "Ünïcode ß 中文 it's 42", "one", "a<|endoftext|> b"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    rows = pack_documents(docs, jobs.vocabulary_path(), capacity=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum((r.ids for r in pieces), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in pieces[1:])
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert pack_documents(docs.limit(0), jobs.vocabulary_path()).count() == 0


def test_packing_wastes_little(spark):
    lengths = np.random.default_rng(2).integers(1, 400, 3_000).tolist()
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    assert pack_pieces(rows).select("sequence_id").distinct().count() <= sum(lengths) / 1024 + 2


def test_benchmark_overlap(spark):
    line = "The quick brown fox, jumps over a lazy dog and runs home AGAIN é today".split()
    items = [(1, " ".join(line)), (2, "tiny item"), (3, None), (4, "!!"), (2, "tiny item"), (None, "null ids too")]
    texts = ["start " + " ".join(line[2:13]).upper().replace("É", "é") + " end", " ".join(line[:9]), "a TINY-item here",
             None, "", "null ids too", "tiny"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in
             benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {0: (13, 11, ["1"]), 1: (9, 0, []), 2: (4, 2, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (3, 3, []),
                     6: (1, 0, [])}
    nothing = benchmark_overlap(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert {r.n_hit for r in nothing} == {0}


def test_benchmark_overlap_equals_a_loop_over_all_windows(spark):
    """Made-up texts of few words, so that items of every size occur in them by chance and in whole."""
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices("abc", k=rng.choice([0, 3, 5, 7, 9, 10, 12, 30])))) for i in range(25)]
    texts = [" ".join(rng.choices("aBcd", k=rng.randint(0, 25)) + items[rng.randrange(25)][1].upper().split()[:rng.randint(3, 30)]
                      + rng.choices("abcd", k=rng.randint(0, 9))) for _ in range(60)]
    want = {}
    for doc, text in enumerate(texts):
        words, hit, found = text.lower().split(), set(), set()
        for item, passage in items:
            own = passage.split()
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows]
            hit.update(j for i in at for j in range(i, i + size))
            found.update([str(item)] if at else [])
        want[doc] = (len(words), len(hit), sorted(found))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    rows = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want


def test_recurring_lines(spark):
    names = [chr(97 + i) * 4 for i in range(12)]
    rows = [(i, f"own line number {i} {n} of its kind {n}\nposted by the user {n} in the news today\nshort", "x", i)
            for i, n in enumerate(names)] + [(50, None, "x", 1), (51, "", "x", 1)]
    found = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, DOCS), ["doc_id"]).collect()}
    assert "posted by" in found[0].text and found[0].leaf == 0
    assert all(re.fullmatch(rf"own line number {i} .*\nshort", found[i].text) for i in range(1, 12))
    assert found[50].text is None and found[51].text == ""


def test_dropped_places_are_not_sent_to_every_task(spark):
    """They grow with the texts, so even a small table takes the way that a large one has to take."""
    docs = spark.createDataFrame([(i, f"posted by all users in the news today\n{i}", "x", 1) for i in range(12)], DOCS)
    plan = drop_recurring_lines(docs, ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def without_recurring(spark, texts):
    """The texts after recurring lines are dropped, by position."""
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], DOCS)
    return [r.text for r in drop_recurring_lines(docs, ["doc_id"]).orderBy("doc_id").collect()]


NAMES = [chr(97 + i) * 4 for i in range(12)]


def test_one_field_in_five_tokens_recurs(spark):
    found = without_recurring(spark, [f"filed under the topic {n}" for n in NAMES])
    assert found == ["filed under the topic aaaa"] + [""] * 11


def test_any_token_can_be_a_field(spark):
    found = without_recurring(spark, [f"Posted by {n} in news\n{n} sent this from a phone" for n in NAMES])
    assert found == ["Posted by aaaa in news\naaaa sent this from a phone"] + [""] * 11


def test_templates_recur_beside_much_other_text(spark):
    # Every value of both fields is common, no pair of values is.
    lines = [f"last changed on the {a} by {b} of our team" for a in NAMES for b in NAMES]
    other = [f"last changed on the {' '.join(f'{w}{n}' for w in ('up', 'to', 'so', 'no', 'go', 'we'))}"
             for n in (a + b + c for a in NAMES for b in NAMES for c in NAMES)]
    found = without_recurring(spark, lines + other)
    assert found == lines[:1] + [""] * (len(lines) - 1) + other


def test_short_lines_recur_unless_their_words_are_common(spark):
    own = [" ".join(f"so {n}{m}" for m in NAMES) for n in NAMES]
    found = without_recurring(spark, [f"{line}\nAll rights reserved.\nSo." for line in own])
    assert found == [f"{own[0]}\nAll rights reserved.\nSo."] + [f"{line}\nSo." for line in own[1:]]


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 8))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (None, [1.0] * 8), (1080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.vec_id % 20 == 0, k=5).toPandas()
    assert set(found.query_id) == set(range(0, 600, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores.round(9)))[:5]
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.score, scores[own.vec_id])
    assert hits >= 0.9 * len(found)
    assert nearest_neighbours(table.limit(0), table.vec_id > 0).count() == 0


@pytest.fixture(scope="module")
def accuracy(spark, tables_dir):
    labels = jobs.table(spark, tables_dir, "labels")
    docs = jobs.table(spark, tables_dir, "documents").select("doc_id", "lang")

    def measure(job, truth, guess):
        rows = job(spark, tables_dir).join(labels, "doc_id", "left").join(docs, "doc_id").where("held_out").toPandas()
        rows = rows[rows[truth].notna()]
        return (rows[truth] == rows[guess]).mean()
    return measure


def test_held_out_accuracy(accuracy):
    assert accuracy(jobs.document_languages, "lang", "lang_pred") > 0.98
    assert accuracy(jobs.document_quality, "quality", "predicted") > 0.95
    assert accuracy(jobs.document_toxicity, "toxic", "predicted") > 0.85


def test_scores_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None, "en", 1), (2, "", "en", 0), (3, "123 ½²① !!", "en", 0), (4, "hello there", "en", 1)],
                                 "doc_id long, text string, lang string, mark int")
    for train in (rows, rows.limit(0)):
        scores = rows.select(
            quality_score(train_quality(train, quality="mark"), rows.text, spark).alias("q"),
            toxicity_score(train_toxicity(train, toxic="mark"), rows.text, spark).alias("t"),
            predict_language(train_language_model(train), rows.text, spark).alias("l")).collect()
        assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in scores)
        assert [r.l.lang_pred for r in scores][:3] == ["und"] * 3


def test_pipeline_on_odd_tables(spark, odd_dir):
    docs = jobs.table(spark, odd_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    packed = corpus_pipeline.run(spark, odd_dir)
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * docs.count() < kept < docs.count()


def test_which_rows_each_stage_keeps(spark, tmp_path):
    """Made-up documents, one case per stage, with a column named like the pipeline's own row keys."""
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))

    passage, story = prose(12), prose(200)
    texts = {1: story, 2: story, 3: story + " end", 4: f"{prose(60)} {passage.upper()} {prose(60)}", 5: prose(80), 6: None}
    texts |= {i: f"{prose(60)}\nShared by reader {n} with all of our friends" for i, n in enumerate(NAMES, 10)}
    docs = spark.createDataFrame([(i, t, len(t or ""), 0) for i, t in texts.items()],
                                 "doc_id long, text string, n_chars long, _row_1 int")
    docs = docs.union(docs.where("doc_id = 5"))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)

    def ids(stage):
        found = stages[stage](spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        return sorted(r.doc_id for r in found.collect())

    assert ids("near-duplicate removal") == sorted(texts.keys() - {2, 3})
    assert ids("benchmark decontamination") == sorted([*texts.keys() - {4}, 5])
    lines = {r.doc_id: r for r in stages["line dedup"](spark, docs, str(tmp_path)).collect()}
    assert lines.keys() == texts.keys() and lines[10].text == texts[10] and lines[1].text == story
    assert all(lines[i].text == texts[i].split("\n")[0] and lines[i].n_chars == len(lines[i].text) for i in range(11, 22))
