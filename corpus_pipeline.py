"""From raw documents to training segmentations: the stages that prepare a text corpus.

Each stage works on what the one before it kept. ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.jaccard_join import near_duplicates
from clickcast.llm.mixing import label_domains, mixing_rates
from clickcast.llm.piece_dropout import encode_pieces
from clickcast.llm.quality import quality_scores
from clickcast.llm.repeated_passages import remove_repeated_passages
from clickcast.llm.workspace import Workspace
from clickcast.sources.tables import read_table


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``."""
    return docs.join(ids.select(F.col("doc_id").alias("__kept")), F.col("doc_id") == F.col("__kept"), "left_semi")


def drop_poor_text(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the documents that the quality model predicts to be good text."""
    scores = quality_scores(docs, read_table(spark, table_dir, "labels"))
    return _keep(docs, scores.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    classes = near_duplicates(docs)
    return _keep(docs, classes.where("doc_id = component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and set ``n_chars`` to what is left."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).where("n_chars > 0").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Thin out toxic text to 1 % of the tokens; a document with a rate of 1 or more stays once."""
    labels = label_domains(read_table(spark, table_dir, "labels")).replace("poor", "good", "domain")
    rates = mixing_rates(docs, labels, {"good": 0.99, "toxic": 0.01}, spare=1.05)
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return _keep(docs, rates.where(draw < F.col("rate")))


def segment(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Encode the texts as pieces, each word in one of several forms."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_domains),
    ("SentencePiece encoding and decoding", segment),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pieces of all documents that pass every stage."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, table_dir, "documents")
    previous = None
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, table_dir), name.replace(" ", "-"))
        if previous is not None:
            work.drop(previous)
        previous = docs
    return docs
