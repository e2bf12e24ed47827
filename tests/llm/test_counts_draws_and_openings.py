"""Token counts, importance resampling and the conversation trie against brute-force versions.

All texts and turns here are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
import sentencepiece

from clickcast.llm.conversation_trie import conversation_trie
from clickcast.llm.target_resampling import nth_key, resample
from clickcast.llm.token_counts import token_counts

TEXTS = ["a b", "", None, " a", "a  b", "x  ", "   ", "it's  5\t\tnow <|endoftext|> é ü", "日本語 \U0001F600 ▁ x", "<s> </s>", "a\0b",
         "  " * 40 + "the  12", "aaaaaaa" * 30, "a  b 　c"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_prefix_has_the_model_s_count(spark, model):
    random.seed(5)
    texts = TEXTS + ["".join(random.choices(letters, k=random.randint(0, 90))) for letters in ("ab theinrs  \n.,0é日本の", "thesandion")
                     for _ in range(150)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1), (0, "a b", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string, within int").repartition(3)
    got = token_counts(docs, model, limits=[0, 3, 1000], prefixes=True).collect()
    assert len(got) == len(rows)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        want = [len(library.encode(text[:k])) for k in range(len(text) + 1)]
        assert (r.prefixes, r.n_tokens, r.n_bytes) == (want, want[-1], len(text.encode())), text
        assert r.within == [max(k for k, n in enumerate(want) if n <= limit) for limit in (0, 3, 1000)]
    assert token_counts(docs.limit(0), model).count() == 0


def test_long_texts_without_spaces(spark, model):
    random.seed(6)
    texts = ["".join(random.choices(letters, k=size)) for letters, size in (("日本語の文章ですね", 300_000), ("ACGT", 60_000))]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model, limits=[100]).collect()
    assert [r.n_tokens for r in got] == [len(library.encode(texts[r.doc_id])) for r in got]
    assert all(len(library.encode(texts[r.doc_id][: r.within[0]])) == 100 for r in got)


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i: i + n]).encode()) % 500 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_draws_the_highest_scores(spark):
    random.seed(7)
    words = ["Red", "green", "blue", "x1", "ünique", "日本", "a" * 70, "b" * 130]
    texts = [random.choice(" .\n").join(random.choices(words, k=random.randint(0, 12))) for _ in range(300)] + [None, "", "...", "İx ẞ"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (None, "red green blue", 1)]
    target = ["red red green", "red green", None]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int").repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), (20, 100), 3, 9, 500).collect()

    found = [(i, *_features(t)) for i, t, _ in rows]
    corpus = collections.Counter(b for _, _, f in found for b in f)
    wanted = collections.Counter(b for t in target for b in _features(t)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (wanted.total() + 500))))
            for b in range(500)]
    want = []
    for i, n, f in found:
        weight, h = sum(gain[b] for b in f), int(hashlib.sha256(f"9:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((i, len(f), weight, score, n))
    able = sorted((r for r in want if r[4] >= 3 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    drawn = {id(r): k for k, r in enumerate(able[: 20 * len(able) // 100], 1)}
    assert sorted(map(tuple, got), key=str) == sorted(((*r[:4], drawn.get(id(r))) for r in want), key=str)
    assert resample(docs.limit(0), docs.select("text")).count() == 0


def test_nth_key_with_many_ties(spark):
    random.seed(8)
    keys = [(random.randint(0, 9), random.randint(0, 40)) for _ in range(500)]
    table = spark.createDataFrame(keys, "fall bigint, id bigint").repartition(7).checkpoint()
    assert [nth_key(table, n) for n in (1, 2, 250, 499, 500)] == [sorted(keys)[n - 1] for n in (1, 2, 250, 499, 500)]


def test_trie_nodes(spark):
    random.seed(9)
    turns = []
    for c in range(120):
        for k in range(random.choice([1, 2, 2, 3, 5])):
            turns.append((c, None if k == 0 else k, random.choice(["user", None]), random.choice(["hi", "", None, "é"]), "x"))
    turns += [(200 + c, k, "user", "copy", "x") for c in range(40) for k in range(4)]
    turns += [(300, 5, "tool", "own way", "x"), (300, 6, "", "on", "x"), (300, 7, "", "on", "x"), (None, 1, "user", "nobody", "x")]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, depth string").repartition(4)
    got = conversation_trie(frame, spark.createDataFrame([(500,), (501,), (3,)], "conv_id int")).collect()

    convs = collections.defaultdict(list, {500: [], 501: []})
    for c, turn, role, text, _ in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        convs[c].append((role or "", text or ""))
    members, want = collections.defaultdict(list), set()
    for c, t in convs.items():
        for k in range(len(t) + 1):
            members[tuple(t[:k])].append(c)
    for node, ids in members.items():
        under = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        want.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(n) == len(node) + 1 for n in under), sum(not any(m[:-1] == n for m in members if m) for n in under),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n), hashlib.sha256(ends.encode()).hexdigest()))
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert conversation_trie(frame.limit(0)).count() == 0
    assert [tuple(r)[:7] for r in conversation_trie(frame.where("conv_id = 300 and turn = 5")).orderBy("depth").collect()] == [
        (300, 0, None, 1, 1, 1, 0), (300, 1, 300, 1, 0, 1, 0)]
