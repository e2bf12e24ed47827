"""Web archives, token files, pieces, quality, licences and mixing: exact round trips and accuracy."""

import hashlib
import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickcast.llm import piece_dropout, warc
from clickcast.llm.grammar import compress, from_bytes, to_bytes
from clickcast.llm.licence_rules import CUES, SENTENCES, find_licences
from clickcast.llm.mixing import mixing_rates
from clickcast.llm.piece_dropout import PieceCodec, encode_pieces
from clickcast.llm.quality import quality_scores
from clickcast.llm.token_files import read_token_files, write_token_files

TEXTS = ["a b", "", None, " a", "a  b", "a \n b", "a\n \nb", "x  ", "it's  5\t\tnow <|endoftext|> é ü", "日本語 \U0001F600 ▁ x",
         "la " * 500, "<s> </s>", "a  b 　c"]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_archives_round_trip(spark):
    long, other = "é" * 80, "x" * 150  # made-up pages
    rows = [(5, "http://a/", long), (2, "http://b/\r\nX: 1", long), (9, None, long), (1, "u", None), (3, "u", ""), (4, "u", "short"),
            (6, "u", "short"), (7, "u", other), (7, "u", other), (None, "u", long)]
    folder = tempfile.mkdtemp()
    written = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder).checkpoint()
    got = warc.read_archives(written, folder).collect()
    assert len(got) == len(rows) and all(r.error is None for r in got)
    assert {(r.page_id, r.record_type, r.refers_to) for r in got} == {
        (5, "revisit", 2), (2, "response", None), (9, "revisit", 2), (None, "revisit", 2), (1, "response", None),
        (3, "response", None), (4, "response", None), (6, "response", None), (7, "response", None)}
    assert {r.payload_digest for r in got if r.page_id in (2, 5, 9)} == {hashlib.sha256(long.encode()).hexdigest()}


def test_damaged_records_are_reported_and_skipped():
    import zstandard

    words = b"made-up dictionary " * 20
    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words))
    one, two = (warc.record(i, "u", b"page", 4, hashlib.sha256(b"page").hexdigest(), None, "2026-01-01T00:00:00Z") for i in (1, 2))
    data = warc.dictionary_frame(words) + pack.compress(one) + b"junk" + pack.compress(two) + pack.compress(one[:-6]) + pack.compress(two)[:-3]
    rows = list(warc.read_records(data))
    assert [(r["page_id"], bool(r["error"])) for r in rows] == [(1, False), (None, True), (2, False), (1, True), (None, True)]


def test_token_files_hold_every_id(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    docs = spark.createDataFrame([(100 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, start int").repartition(3)
    folder = tempfile.mkdtemp()
    files = write_token_files(docs, folder, path).checkpoint()
    got = sorted(map(tuple, read_token_files(files, folder).collect()))
    plain, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in sorted((100 - i, t) for i, t in enumerate(TEXTS)):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_special_tokens_and_too_large_ids(spark, tokenizers):
    path, folder = f"{tokenizers}/byte_bpe_50k.json", tempfile.mkdtemp()
    texts = ["before <|endoftext|> after", "a b<|endoftext|><|endoftext|>c  d"]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    files = write_token_files(docs, folder, path)
    (name,) = [r.name for r in files.collect()]
    shard = from_bytes(open(f"{folder}/{name}", "rb").read())
    assert shard.decode(0).tolist() == [19052, 220, 50256, 706, 2] and shard.decode(1).tolist().count(50256) == 2
    assert write_token_files(docs.limit(0), folder, path).count() == 0
    with pytest.raises(Exception, match="below 65536"):
        write_token_files(docs, folder, path, end_id=70_000).collect()


def test_long_repeats_become_few_symbols():
    passage = np.random.default_rng(3).integers(0, 900, 300)
    shard = compress(np.arange(100), np.tile(passage, 100), np.arange(101) * 300, 1000)
    assert shard.lengths.max() > 100 and len(shard.symbols) < 1000
    assert all(np.array_equal(shard.decode(i), passage) for i in (0, 57, 99))


def test_grammar_compresses_and_decodes_any_document():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 6, n) for n in (0, 1, 4000, 3, 2500)] + [np.zeros(999, int)]
    starts = np.cumsum([0, *map(len, docs)])
    shard = from_bytes(to_bytes(compress(np.arange(6), np.concatenate(docs), starts, 50)))
    assert len(shard.symbols) < starts[-1] / 2 and len(shard.rules)
    for i in (5, 2, 0, 4, 3, 1):
        assert shard.decode(i).tolist() == docs[i].tolist()
    with pytest.raises(ValueError):
        from_bytes(to_bytes(shard)[:-1])


def test_long_words_merge_like_short_ones(tokenizers, monkeypatch):
    codec, rng = PieceCodec(f"{tokenizers}/piece_bpe_32k.model"), np.random.default_rng(6)
    texts = pa.array(["".join(rng.choice(list(letters), n)) for letters in ("thesandionr", "日本語の文章", "aé\U0001F600b") for n in (255, 256, 700)]
                     + ["a b " + "x" * 400 + " cc" + " " * 300 + "d"])  # made up
    keys = np.arange(len(texts), dtype=np.uint64) * np.uint64(7919)
    for dropout in (0.0, 0.3):
        monkeypatch.setattr(piece_dropout, "LONG_WORD", 256)
        alone = codec.encode(texts, keys, dropout)
        monkeypatch.setattr(piece_dropout, "LONG_WORD", 10**9)
        assert all(map(np.array_equal, alone, codec.encode(texts, keys, dropout)))


def test_pieces_match_the_library_and_always_decode(spark, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    codec, library = PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t for t in TEXTS if "▁" not in (t or "")]  # the library reads this mark as a space
    ids, at = codec.encode(pa.array(texts), np.zeros(len(texts), np.uint64), 0.0)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode(t or "") for t in texts]
    docs = spark.createDataFrame(list(enumerate(TEXTS + TEXTS)), "doc_id bigint, text string")
    one, same, other = ({r.doc_id: r.pieces for r in encode_pieces(docs, path, 0.3, seed).where("lossless").collect()} for seed in (1, 1, 2))
    assert len(one) == 2 * len(TEXTS) and one == same and one != other and one[10] != one[10 + len(TEXTS)]


def test_each_occurrence_is_split_in_its_own_way(tokenizers):
    codec = PieceCodec(f"{tokenizers}/piece_bpe_32k.model")
    ids, at = codec.encode(pa.array(["international"] * 3000), np.arange(3000, dtype=np.uint64) * np.uint64(7919), 0.3)
    assert len({tuple(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:])}) > 20


def test_quality_is_learned_outside_the_held_out_third(spark):
    rng = np.random.default_rng(4)
    words = lambda: [f"word{i}" for i in rng.integers(0, 99, 60)]
    rows = [(i, " ".join(words()) if i % 3 else "### ".join(words()), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "x")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5000, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    held = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(got) == 903 and all(got[i].held_out for i in held) and sum(r.held_out for r in got.values()) >= len(held)
    assert np.mean([got[i].predicted == rows[i][2] for i in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_licence_sequences(spark):
    grant, notice = (SENTENCES[k][0] for k in ("mit-grant", "mit-notice"))
    texts = [f"Heading\n\n{grant.capitalize()}:\n\n{notice}.", f"{grant}.", "Some words.\nReleased under the MIT License.\nMore.",
             "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.",
             "the license of a driver", "", None]
    got = [r.licences for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()]
    assert got == [["MIT"], [], ["MIT"], ["GPL-3.0-only", "CC-BY-NC-4.0"], [], [], []]
    import re
    assert all(re.search("|".join(CUES), s) for group in SENTENCES.values() for s in group)


def test_a_licence_among_very_much_punctuation(spark):
    text = "Licensed under the MIT License" + "! ." * 400_000 + "-" * 400_000 + " under the MPL 2.0"  # made up
    (row,) = find_licences(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert row.licences[:1] == ["MIT"]


def test_common_licence_notices(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License\n"
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = "\n".join(f"{SENTENCES[k][0].capitalize()}." for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    cases = [
        ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\n'
         "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law", "Apache-2.0"),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
        (gnu.format("", "2"), "GPL-2.0-or-later"), (gnu.format("", "3"), "GPL-3.0-or-later"), (gnu.format("Lesser ", "2.1"), "LGPL-2.1-or-later"),
        (bsd, "BSD-2-Clause"),
        (bsd + "\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
         "derived from this software without specific prior written permission.", "BSD-3-Clause"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint main", "GPL-2.0-or-later"),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    assert [r.licences for r in find_licences(docs).orderBy("doc_id").collect()] == [[name] for _, name in cases]


def test_mixing_meets_its_targets(spark):
    # Made-up documents: a fifth of them hold the sign of the domain "b".
    rows = [(i, " ".join(["common"] * 20 + [f"n{i}"] + (["sign"] if i % 5 == 0 else [])), "b" if i % 5 == 0 else "a") for i in range(1000)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(2000, None), (2001, "")], "doc_id bigint, text string")
    marks = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3] + [(1, None), (2, "unknown")], "doc_id bigint, domain string")
    rates = mixing_rates(docs, marks, {"a": 0.95, "b": 0.05})
    a, b = rates.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col(f"p_{d}")) for d in "ab"]).first()
    assert abs(b / (a + b) - 0.05) < 0.003 and rates.count() == 1002 and rates.where("rate < 0 or rate is null").count() == 0
    assert {r.rate for r in mixing_rates(docs, marks.limit(0), {"a": 1.0}).collect()} == {1.0}
    assert mixing_rates(docs.limit(0), marks, {"a": 0.5, "b": 0.5}).count() == 0


def test_mixing_tells_poor_text_by_its_make_up(spark):
    # Made-up documents without a word in common: every fifth is full of symbols or says words twice.
    poor = lambda i, j: f"x{i}y{j}###" if i % 2 else f"x{i}y{j // 9}"
    rows = [(i, " ".join(poor(i, j) if i % 5 == 0 else f"x{i}y{j}" for j in range(40))) for i in range(600)]
    marks = spark.createDataFrame([(i, "poor" if i % 5 == 0 else "good") for i, _ in rows if i % 3], "doc_id bigint, domain string")
    got = mixing_rates(spark.createDataFrame(rows, "doc_id bigint, text string"), marks, {"good": 0.96, "poor": 0.04}).collect()
    assert all((r.p_poor > 0.5) == (r.doc_id % 5 == 0) for r in got if r.doc_id % 3 == 0)
