"""Scoring documents for quality with an additive model over statistics of their whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.additive_model import fit
from clickcast.llm.words import hash_words, pieces, text_buffer
from clickcast.llm.workspace import Workspace
from clickcast.sources.tables import read_table

TRAINING_ROWS = 50_000  # most labelled rows that the model is fitted on, drawn by a hash of the id

_KINDS = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": [32], "line": [10, 13],
          "stop": b".?;:", "comma": b",", "quote": b"'\"`", "bracket": b"()[]{}<>", "bar": b"|/\\", "call": b"!",
          "mark": b"#$%&*+=@^_~", "dash": b"-", "letter byte": range(128, 256)}
_KIND = np.full(256, len(_KINDS))
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND[list(_bytes)] = _i
FEATURES = [*_KINDS, "other", "words", "distinct words", "word bytes", "long words", "repeated next word", "line words"]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text: shares of its bytes by kind, and shapes of its words.

    A null or empty text has zeros throughout.
    """
    raw, at = text_buffer(texts)
    kinds, size = len(_KINDS) + 1, np.diff(at)
    doc = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(doc * kinds + _KIND[raw], minlength=len(size) * kinds).reshape(-1, kinds)
    hashes, ends, start, stop = hash_words(texts)
    n, of = np.diff(ends), np.repeat(np.arange(len(size)), np.diff(ends))
    per_text = lambda flags: np.bincount(of, flags, len(size))
    order = np.lexsort((hashes, of))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order].view(np.int64)) != 0) | (np.diff(of[order]) != 0)
    again = np.zeros(len(order), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    length, some = stop - start, np.maximum(n, 1)
    shapes = [np.log1p(n), np.bincount(of[order], new, len(size)) / some, per_text(length) / some,
              per_text(length > 12) / some, per_text(again) / some, n / (1 + counts[:, list(_KINDS).index("line")])]
    return np.column_stack([counts / np.maximum(size, 1)[:, None], *shapes])


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        x = text_features(batch.column("text"))
        yield pa.record_batch({"id": batch.column("id"), "x": pa.FixedSizeListArray.from_arrays(
            pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))})


def in_held_out_fold(id_column: str) -> Column:
    """Whether a document belongs to the third that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``<id_column>, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the probability that ``label_column`` is 1, from the text alone, and ``predicted`` is
    1 from 0.5 on. The model learns from at most about ``training_rows`` labelled rows outside the
    held-out third. Null and empty texts are scored like any other; a null id is never held out.
    Labels other than 0 and 1 are ignored. Without labels every score is 0.5.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "quality")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    known = work.save(docs.mapInArrow(_feature_batches, "id bigint, x array<double>"), "features")

    marks = labels.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("int").alias("y"))
    marks = marks.where(F.col("y").isin(0, 1) & F.col("id").isNotNull() & ~in_held_out_fold("id"))
    share = training_rows / max(1, marks.count())
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30))
    rows = known.join(marks.where(drawn), "id").select("id", "x", "y").toPandas().sort_values("id", kind="stable")
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(FEATURES)))
    model = spark.sparkContext.broadcast(fit(x, rows["y"].to_numpy(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(FEATURES))
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(model.value.score(x))})

    scored = known.mapInArrow(score, "id bigint, score double")
    return scored.select(F.col("id").alias(id_column), in_held_out_fold("id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely each document is to be labelled good text, for leaving out the rest."""
    return quality_scores(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))
