"""Near duplicates, repeated passages and vector groups against brute force, odd rows included."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import multi_index, projection_dedup
from clickcast.llm.jaccard_join import near_duplicates
from clickcast.llm.multi_index import nearest_neighbours
from clickcast.llm.projection_dedup import near_duplicate_vectors
from clickcast.llm.repeated_passages import chain, remove_repeated_passages, repeated_passages
from clickcast.llm.workspace import FREE_SHUFFLES, Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(rng, n):
    return [f"w{i}" for i in rng.integers(0, 5000, n)]


def made_up_texts():
    """Near copies of one text with up to six edits, exact copies, short, repeating and empty texts."""
    rng = np.random.default_rng(5)
    base, texts = made_up_words(rng, 120), ["", None, "  \n", "one", "One", "two words", "la " * 300, "la " * 299]
    for edits in [0, 0, 0, *rng.integers(0, 7, 60)]:
        copy = list(base)
        for i in rng.integers(0, len(copy), edits):
            copy[i] = f"e{rng.integers(0, 8)}"
        texts.append(" ".join(copy))
    return texts + [" ".join(made_up_words(rng, int(n))) for n in rng.integers(1, 200, 60)]


def brute_classes(texts, k, num, den):
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i: i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and den * len(a & b) >= num * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("k,num,den", [(3, 9, 10), (5, 4, 5)])
def test_classes_equal_brute_force(spark, k, num, den):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, component_id string")
    got = near_duplicates(docs, words=k, num=num, den=den)
    assert sorted(map(tuple, got.collect())) == brute_classes(texts, k, num, den)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (2, "a b c d")], "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == [(1, 1, 1), (2, 1, 1), (None, 1, None)]
    none = docs.limit(0)
    assert near_duplicates(none).count() == repeated_passages(none).count() == remove_repeated_passages(none).count() == 0


def test_passages_are_found_and_cut(spark):
    rng = np.random.default_rng(3)
    passage = made_up_words(rng, 80)
    edited = passage[:40] + ["changed"] + passage[41:]
    texts = [made_up_words(rng, 90) + passage + made_up_words(rng, 90), made_up_words(rng, 30) + edited,
             passage + made_up_words(rng, 200), made_up_words(rng, 300), ["la"] * 500, ["la"] * 400, [], passage[:40]]
    docs = spark.createDataFrame([(i, " ".join(t), i) for i, t in enumerate(texts)] + [(90, None, 0), (None, " ".join(passage), 0)],
                                 "doc_id bigint, text string, start_word int")
    found = {r.doc_id: (r.start_word, r.end_word, r.source_id, r.matched_words) for r in repeated_passages(docs).collect()}
    assert found == {1: (30, 110, 0, 79), 2: (0, 80, 0, 80), 5: (0, 400, 4, 400)}
    cut = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert cut[0] == " ".join(texts[0]) and cut[2] == " ".join(texts[2][80:]) and cut[1].split() == texts[1][:30]
    assert cut[5] == "" and cut[90] is None and cut[7] == " ".join(passage[:40]) and len(cut) == 10


def test_template_does_not_hide_an_exact_copy(spark):
    rng = np.random.default_rng(11)
    texts, n = [], 12
    for k in range(n):
        parts = [(made_up_words(rng, 32), made_up_words(rng, 9), made_up_words(rng, 9)) for _ in range(8)]
        form = [w for fixed, own, _ in parts for w in fixed + own]
        copy = [w for fixed, _, own in parts for w in fixed + own]
        texts += [(k, form), (100 + k, copy), (200 + k, made_up_words(rng, 20) + copy[20:-20] + made_up_words(rng, 20))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id bigint, text string")
    found = {(r.doc_id, r.source_id) for r in repeated_passages(docs).collect()}
    assert {(200 + k, 100 + k) for k in range(n)} <= found


def test_edited_passages_are_found(spark):
    rng = np.random.default_rng(12)
    texts, n = [], 200
    for k in range(n):
        passage = made_up_words(rng, 66)
        edited = list(passage)
        for i in rng.permutation(np.arange(1, 65))[:12]:  # 82 % of the words stay
            edited[i] = f"e{i}"
        texts += [(k, made_up_words(rng, 40) + passage + made_up_words(rng, 40)),
                  (1000 + k, made_up_words(rng, 40) + edited + made_up_words(rng, 40))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id bigint, text string")
    found = {(r.doc_id, r.source_id) for r in repeated_passages(docs).collect()}
    assert len(found & {(1000 + k, k) for k in range(n)}) >= 0.97 * n


def test_fragments_do_not_hide_a_whole_passage(spark):
    rng = np.random.default_rng(13)
    texts, n = [], 60
    for k in range(n):
        passage = made_up_words(rng, 80)
        for at, part in enumerate([passage[:40], passage[40:], passage, passage]):
            texts.append((1000 * at + k, made_up_words(rng, 30) + part + made_up_words(rng, 30)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id bigint, text string")
    found = {(r.doc_id, r.source_id) for r in repeated_passages(docs).collect()}
    assert found == {(3000 + k, 2000 + k) for k in range(n)}


def test_seeds_leave_the_disk_before_words_are_read(spark, monkeypatch):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before, left, save = shuffled(), {}, Workspace.save

    def watched(self, df, name, **options):
        saved = save(self, df, name, **options)
        until = time.time() + 10  # files go in the background
        while shuffled() - before and name == "chains" and time.time() < until:
            time.sleep(0.1)
        left[name] = shuffled() - before
        return saved

    monkeypatch.setattr(Workspace, "save", watched)
    setting = spark.conf.get(FREE_SHUFFLES, None)
    text = " ".join(made_up_words(np.random.default_rng(3), 80))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string").repartition(2)
    assert [(r.doc_id, r.source_id, r.matched_words) for r in repeated_passages(docs).collect()] == [(2, 1, 80)]
    assert left["chains"] == set()
    assert spark.conf.get(FREE_SHUFFLES, None) == setting


def test_chain_prefers_close_blocks_in_order():
    p, q, n = np.array([0, 20, 40, 22]), np.array([0, 20, 40, 900]), np.array([10, 10, 10, 12])
    assert chain(p, q, n) == [[0, 1, 2], [3]]


def made_up_vectors():
    rng = np.random.default_rng(1)
    v = rng.standard_normal((300, 16))
    v[50:170] = v[50] + 0.02 * rng.standard_normal((120, 16))  # a large group of near copies
    rows = [(i, x.tolist(), int(i % 2) if i < 50 or i >= 170 else 1) for i, x in enumerate(v)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1),
           (904, [1.0, 2.0], 1), (905, v[60].tolist(), None), (906, [float("inf")] * 16, 1)]
    return v, rows + odd


def test_vector_groups_equal_brute_force(spark):
    v, rows = made_up_vectors()
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:300]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    links = {r.vec_id: r.n_links for r in got}
    assert links == {i: int(near[i].sum()) - 1 for i in range(300)} | {i: 0 for i in range(900, 907)}
    assert {r.vec_id for r in got if not r.kept} == set(range(51, 170))


def test_neighbours_recall_and_order(spark):
    v, rows = made_up_vectors()
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=5).collect()
    exact = v @ v.T
    np.fill_diagonal(exact, -np.inf)
    found = 0
    for q in range(0, 300, 10):
        hits = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [h[0] for h in hits] == [1, 2, 3, 4, 5] and [(-h[2], h[1]) for h in hits] == sorted((-h[2], h[1]) for h in hits)
        assert all(abs(h[2] - exact[q, h[1]]) < 1e-9 for h in hits)
        found += len({h[1] for h in hits} & set(np.argsort(-exact[q])[:5].tolist()))
    assert len(got) == 150 and found >= 0.9 * 150
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    few = nearest_neighbours(df.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2


def test_links_of_a_component_are_counted_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(projection_dedup, "BLOCK", 8)
    monkeypatch.setattr(projection_dedup, "STRIPE", 2)
    rng = np.random.default_rng(6)
    v = np.array([1.0, 0, 0, 0]) + rng.normal(0, 0.07, (150, 4))
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & ~np.eye(150, dtype=bool)
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(near.sum(1).tolist()))


def test_clustered_queries_need_few_vectors(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "QUERY_BLOCK", 32)
    monkeypatch.setattr(multi_index, "LANE_ROWS", 300)
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (20, 8))
    centres *= 10 / np.linalg.norm(centres, axis=1, keepdims=True)  # of one length, so the nearest have the largest product
    v = centres[np.arange(2000) % 20] + rng.normal(0, 0.1, (2000, 8))
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id bigint, embedding array<double>")
    asked = [i for i in range(2000) if i % 7 == 0]
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 7 == 0, k=5, share=0.3).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert sorted(found) == asked and all(len(x) == 5 for x in found.values())
    score = v[asked] @ v.T
    score[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-score, axis=1)[:, :5]
    assert sum(len(found[q] & set(b.tolist())) for q, b in zip(asked, best)) >= 0.9 * 5 * len(asked)
