"""Mixing documents so that each domain gets its share of the tokens.

A labelled table says which domain some documents belong to. A naive Bayes classifier over their
words and the texts' make-up (symbols, capitals, digits, repeated words and lines) gives every document a probability for each domain, so a document can count
towards several. Projected-gradient least squares then finds a rate for each document, never below
zero, at which the domains' expected token totals meet their targets. A step is the same few numbers
for all documents, so no rates are stored or shuffled: a document's rate follows from the steps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.workspace import Workspace
from clickcast.sources.tables import read_table

TRAINING_ROWS = 20_000  # most labelled documents that the classifier learns from, drawn by a hash of the id
WORDS = 500  # most telling words that it uses
CLEAR_SIGN = 0.5  # information, in nats per document, that a word must give about the domain
STEPS = 40
CLOSE_ENOUGH = 1e-3  # of the whole total, in every domain


def _words(text: Column) -> Column:
    """A text's parts between spaces and line ends, as written."""
    return F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")


def _make_up(text: Column, words: Column) -> Column:
    """Signs of how a text is written: each share of it as a level, finer near zero. They
    begin with a line end, so no word equals one."""
    lines = F.split(text, "\n")
    part = lambda kind: 1 - F.length(F.regexp_replace(text, f"{kind}+", "")) / F.greatest(F.length(text), F.lit(1))
    again = lambda parts: 1 - F.size(F.array_distinct(parts)) / F.size(parts)
    shares = {"symbols": part(r"[^\p{L}\p{M}\p{N}\s.,;:'?()-]"), "capitals": part(r"\p{Lu}"), "digits": part(r"\p{N}"),
              "words again": again(words), "lines again": again(lines), "echoes": part(r"(?<!\S)(\S++)(?:\s\1(?!\S))")}
    level = lambda share: F.floor(10 * F.sqrt(share)).cast("string")
    return F.array(*[F.concat(F.lit(f"\n{name} "), level(share)) for name, share in shares.items()])


def _signs(text: Column) -> Column:
    return F.concat(_words(text), _make_up(text, _words(text)))


def _word_weights(labelled: DataFrame, domains: list[str], sizes: dict[str, int]) -> list[tuple]:
    """``word``, then for each domain how much the word's presence and its absence speak for it."""
    counts = labelled.select("domain", F.explode(F.array_distinct(_signs(F.col("text")))).alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)], F.count("*").alias("n"))
    rows = sum(sizes.values())
    share = [(F.col(f"n{i}") + 0.5) / (sizes[d] + 1) for i, d in enumerate(domains)]
    telling = sum((F.col(f"n{i}") * F.log(p / ((F.col("n") + 0.5) / (rows + 1))) for i, p in enumerate(share)), F.lit(0.0))
    # Common words lean a little to whichever domain has the longer texts; only clear signs count.
    clear = counts.withColumn("telling", telling).where((F.col("n") >= 5) & (F.col("telling") >= CLEAR_SIGN * F.col("n")))
    best = clear.orderBy(F.desc("telling"), "word").limit(WORDS)
    return [tuple(r) for r in best.select("word", *[F.log(p) for p in share], *[F.log(1 - p) for p in share]).collect()]


def _posteriors(docs: DataFrame, weights: list[tuple], priors: list[float]) -> DataFrame:
    """``id, tokens, p0, p1, ...`` for each row of ``docs``."""
    k = range(len(priors))
    absent = [math.log(priors[i]) + sum(w[1 + len(priors) + i] for w in weights) for i in k]
    table = docs.sparkSession.createDataFrame(
        [(w[0], *[w[1 + i] - w[1 + len(priors) + i] for i in k]) for w in weights],
        "word string, " + ", ".join(f"w{i} double" for i in k))
    known = F.array(*[F.lit(w[0]) for w in weights]).cast("array<string>")
    words = _words(F.col("text"))
    rows = docs.select("id", F.monotonically_increasing_id().alias("row"), _size(F.col("text"), words).alias("tokens"),
                       F.array_intersect(_signs(F.col("text")), known).alias("words"))
    told = rows.select("id", "row", "tokens", F.explode_outer("words").alias("word"))
    sums = told.join(F.broadcast(table), "word", "left").groupBy("row", "id", "tokens").agg(
        *[(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)) + absent[i]).alias(f"s{i}") for i in k])
    top = F.greatest(*[F.col(f"s{i}") for i in k]) if len(priors) > 1 else F.col("s0")
    parts = [F.exp(F.col(f"s{i}") - top) for i in k]
    whole = sum(parts[1:], parts[0])
    return sums.select("id", "tokens", *[(p / whole).alias(f"p{i}") for i, p in enumerate(parts)])


def _size(text: Column, words: Column) -> Column:
    return F.when(text == "", 0).otherwise(F.size(words)).cast("bigint")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_column: str = "doc_id",
                 text_column: str = "text", domain_column: str = "domain", spare: float = 1.0) -> DataFrame:
    """``<id_column>, n_tokens, rate`` and ``p_<domain>`` for every row of ``docs``.

    ``labelled`` has an id and a domain for some documents; ``targets`` are the domains' shares of the
    expected tokens. The total is such that documents of the domain with the largest target are used
    ``spare`` times on average. A rate of 0.3 means "use with probability 0.3", one of 2 "use twice".
    Tokens are words between spaces. Null and empty texts have none and get their domains' rate like
    others. Labels that are null or name no target are ignored, and a target without labelled
    documents gets no tokens. Without any labels all rates are 1.
    """
    work = Workspace(docs.sparkSession, "mixing")
    plain = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    marks = labelled.select(F.col(id_column).cast("bigint").alias("id"), F.col(domain_column).alias("domain"))
    marks = marks.where(F.col("domain").isin(*targets) & F.col("id").isNotNull())
    share = min(1.0, TRAINING_ROWS / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = work.save(plain.join(marks, "id"), "labelled")
    sizes = {r["domain"]: r["count"] for r in chosen.groupBy("domain").count().collect()}
    domains = [d for d in targets if sizes.get(d)]
    if not domains:
        return plain.select(F.col("id").alias(id_column), _size(F.col("text"), _words(F.col("text"))).alias("n_tokens"), F.lit(1.0).alias("rate"),
                            *[F.lit(None).cast("double").alias(f"p_{d}") for d in targets])
    weights = _word_weights(chosen, domains, sizes)
    work.drop(chosen)
    known = work.save(_posteriors(plain, weights, [sizes[d] / sum(sizes.values()) for d in domains]), "posteriors")

    p = [F.col(f"p{i}") for i in range(len(domains))]

    def totals(rate: Column) -> list[float]:
        return [x or 0.0 for x in known.agg(*[F.sum(rate * F.col("tokens") * c) for c in p]).first()]

    natural = totals(F.lit(1.0))
    goal_share = [targets[d] / sum(targets[x] for x in domains) for d in domains]
    lead = goal_share.index(max(goal_share))
    goal = [spare * natural[lead] / goal_share[lead] * g for g in goal_share]
    rate, now = F.lit(1.0), natural
    for _ in range(STEPS):
        if all(abs(n - g) <= CLOSE_ENOUGH * sum(goal) for n, g in zip(now, goal)):
            break
        # The gradient over a document's rate, each domain scaled by its natural size.
        slope = [(n - g) / s if s else 0.0 for n, g, s in zip(now, goal, natural)]
        rate = F.greatest(F.lit(0.0), rate - sum((c * s for c, s in zip(p[1:], slope[1:])), p[0] * slope[0]))
        now = totals(rate)
    index = {d: i for i, d in enumerate(domains)}
    return known.select(F.col("id").alias(id_column), F.col("tokens").alias("n_tokens"), rate.alias("rate"),
                        *[(p[index[d]] if d in index else F.lit(0.0)).alias(f"p_{d}") for d in targets])


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality and toxicity marks: ``toxic``, else ``poor`` or ``good``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often to use each document so that poor text makes up 4 % and toxic text 1 % of the tokens."""
    targets = {"good": 0.95, "poor": 0.04, "toxic": 0.01}
    labels = label_domains(read_table(spark, table_dir, "labels"))
    return mixing_rates(read_table(spark, table_dir, "documents"), labels, targets)
