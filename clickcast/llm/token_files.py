"""Corpora as files of token ids, in document order, that can be decoded from any document on."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickcast.llm.grammar import SYMBOLS, compress, from_bytes, to_bytes
from clickcast.llm.shared_files import one_task_each, read_file, task_file_name, write_file
from clickcast.llm.words import pieces
from clickcast.llm.workspace import Workspace
from clickcast.operators.ranking import running_sums
from clickcast.sources.tables import read_table

SHARD_TOKENS = 4 << 20  # a file is closed once it holds this many
KNOWN_WORDS = 2_000_000  # words whose ids a Python worker remembers, at some 40 bytes each
TEXT_BYTES = 6 << 20  # encoded at a time; each time known words are looked up anew
LINE_WORDS = 1000  # words that the tokenizer gets as one text
END_ID = 2


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each different word once.

    The tokenizer splits a text before every space that a visible character follows, so the stretches
    between such spaces can be encoded apart. Texts where a space is followed by more white space are
    encoded whole, and so are those that name a special token, which then gets its id.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        # A byte-level token is written with one character for each of its bytes.
        self.bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.size)])
        self.words, self.ids = pa.array([], pa.large_string()), _lists([], [0])

    def _encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text."""
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return _lists(np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)]))

    def _encode_spaced(self, words: pa.Array) -> pa.Array:
        """The ids of words that each follow a space. The tokenizer gets many at a time, and the ids of
        each word are told apart by their bytes."""
        lines = [" " + " ".join(words.slice(i, LINE_WORDS).to_pylist()) for i in range(0, len(words), LINE_WORDS)]
        ids = self._encode(lines).flatten().to_numpy()
        word_ends = np.cumsum(np.concatenate([[0], pc.binary_length(words).to_numpy() + 1]))
        id_ends = np.cumsum(np.concatenate([[0], self.bytes[ids]]))
        if id_ends[-1] != word_ends[-1]:
            raise ValueError("the tokenizer does not keep every byte of a text")
        return _lists(ids, np.searchsorted(id_ends, word_ends))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the n + 1 offsets of the texts in them."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, r" [\s\p{Z}\x{85}\x0B\x1C-\x1F]| $")
        for name in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        parts = pc.split_pattern(pc.if_else(whole, pa.scalar("", pa.large_string()), texts), " ")
        at, words = parts.offsets.to_numpy(), parts.flatten()
        # No space stands before the head of a text: its first word, or all of a text encoded whole.
        heads = self._encode(pc.if_else(whole, texts, words.take(pa.array(at[:-1]))).to_pylist())
        coded = words.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        unknown = coded.dictionary.filter(place.is_null())
        place = place.to_numpy(zero_copy_only=False).copy()
        place[np.isnan(place)] = len(self.words) + np.arange(len(unknown))
        ids = pa.concat_arrays([self.ids, self._encode_spaced(unknown)])
        if len(ids) <= KNOWN_WORDS:
            self.words, self.ids = pa.concat_arrays([self.words, unknown]), ids
        code = place.astype(np.int64)[coded.indices.to_numpy()]
        code[at[:-1]] = len(ids) + np.arange(len(texts))
        lists = pa.concat_arrays([ids, heads]).take(pa.array(code))
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[at]


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(ids, pa.uint32()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _with_ends(tokens: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(tokens, starts[1:], end_id), starts + np.arange(len(starts))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write ``docs`` in ascending id order; returns ``name, first_id, last_id, tokens`` per file.

    Each document's ids end with ``end_id``; a null or empty text has that id alone. Run the result
    once, and read the files that it lists.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size, done = _encoder(tokenizer), [], 0, 0
        if max(encoder.size - 1, end_id) >= SYMBOLS:
            raise ValueError(f"token ids must be below {SYMBOLS} to be stored; {tokenizer} has {encoder.size}")

        def close() -> pa.RecordBatch:
            ids, tokens, lengths = (np.concatenate(x) for x in zip(*held))
            starts = np.concatenate([[0], np.cumsum(lengths)])
            name = task_file_name(done, ".tokens")
            write_file(folder, name, to_bytes(compress(ids, tokens, starts, encoder.size)))
            return pa.record_batch({"name": pa.array([name]), "first_id": pa.array([int(ids[0])]),
                                    "last_id": pa.array([int(ids[-1])]), "tokens": pa.array([len(tokens)])})

        for batch in pieces(batches, "text", TEXT_BYTES):
            tokens, starts = _with_ends(*encoder.encode(batch.column("text")), end_id)
            held.append((batch.column("id").to_numpy(), tokens.astype(np.uint16), np.diff(starts)))
            size += len(tokens)
            if size >= SHARD_TOKENS:
                yield close()
                held, size, done = [], 0, done + 1
        if held:
            yield close()

    return docs.where("id is not null").repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, "name string, first_id bigint, last_id bigint, tokens bigint")


def read_token_files(files: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """``<id_column>, start, n_tokens, ids_crc32`` of each document, from the files alone.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the checksum of its ids
    as little-endian 32-bit numbers.
    """
    order = [F.col("first_id"), F.col("last_id"), F.col("name")]
    placed = running_sums(files, [], order, ["tokens"], prefix="upto_").select(
        "name", (F.col("upto_tokens") - F.col("tokens")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column("name").to_pylist(), batch.column("before").to_pylist()):
                shard = from_bytes(read_file(folder, name))
                sums = [zlib.crc32(shard.decode(i).astype("<u4").tobytes()) for i in range(len(shard.doc_ids))]
                yield pa.record_batch({"id": pa.array(shard.doc_ids), "start": pa.array(shard.starts[:-1] + before),
                                       "n": pa.array(np.diff(shard.starts)), "crc": pa.array(sums, pa.int64())})

    return one_task_each(placed, "name").mapInArrow(read, "id bigint, start bigint, n bigint, crc bigint").toDF(
        id_column, "start", "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, table_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents to token files for training, and list where each document lies in them.

    ``tokenizer`` is the path of a tokenizer file; by default a byte-level one in ``$TOKENIZER_DIR``.
    """
    work = Workspace(spark, "token-files")
    folder = work.path("tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = work.save(write_token_files(read_table(spark, table_dir, "documents"), folder, tokenizer), "files")
    return read_token_files(files, folder)
