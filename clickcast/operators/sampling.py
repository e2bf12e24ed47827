"""Balancing, splitting and fold assignment that depend only on row contents and a seed.

Nothing here uses ``limit``, ``randomSplit`` or row positions, so results do not change with the
number of partitions, the order rows arrive in or which executor ran a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.operators.ranking import rank_within_groups
from clickcast.sources.tables import materialize

DEFAULT_SEED = 42
BALANCE_BUCKETS = 4096  # hash buckets used to find the cut among non-clicks
_TWO_POW_53 = float(2**53)
HOT_COPIES = 1 << 16  # copies of one row re-expanded by a single task at most


def content_hash(df: DataFrame, seed: int, salt: str, columns=None) -> Column:
    """A 64-bit hash of the whole row (or ``columns``) with a seed and a salt.

    Null markers are hashed too, so rows whose values differ only in where the nulls are differ.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    parts: list[Column] = [F.lit(salt), F.lit(seed)]
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1) using its top 53 bits."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def key_hash(df: DataFrame, seed: int, salt: str, key: str = "impid") -> Column:
    """Hash of ``key`` with seed and salt; the whole row's hash when the key is null or absent."""
    whole = content_hash(df, seed, salt)
    if key not in df.columns:
        return whole
    return F.when(F.col(key).isNotNull(), F.xxhash64(F.lit(salt), F.lit(seed), F.col(key))).otherwise(whole)


def train_test_split(df: DataFrame, train_share: float = 0.7, seed: int = DEFAULT_SEED,
                     key: str = "impid", side: str = "side") -> DataFrame:
    """Add ``side`` = "train" or "test", a function of the row's key and the seed only.

    Repeats of a key share a side. A filter on ``side`` is a narrow operation; no shuffle.
    """
    u = unit_interval(key_hash(df, seed, "split", key))
    return df.withColumn(side, F.when(u < F.lit(float(train_share)), F.lit("train")).otherwise(F.lit("test")))


def split_sides(df: DataFrame, train_share: float = 0.7, seed: int = DEFAULT_SEED,
                key: str = "impid") -> tuple[DataFrame, DataFrame]:
    """The training and held-out sides of :func:`train_test_split`, without the side column."""
    tagged = train_test_split(df, train_share, seed, key, side="__side")
    train = tagged.where(F.col("__side") == "train").drop("__side")
    test = tagged.where(F.col("__side") == "test").drop("__side")
    return train, test


def assign_folds(df: DataFrame, folds: int, seed: int = DEFAULT_SEED, key: str = "impid",
                 out: str = "fold") -> DataFrame:
    """Add ``out`` in 0..folds-1 from the row's key (whole row when null) and the seed."""
    return df.withColumn(out, F.pmod(key_hash(df, seed, "fold", key), F.lit(folds)).cast("int"))


def class_counts(df: DataFrame, label: str = "label") -> tuple[int, int]:
    """(clicks, non-clicks) in one aggregation; two numbers reach the driver."""
    row = df.agg(
        F.count_if(fx.is_click(label)).alias("p"),
        F.count_if(~fx.is_click(label)).alias("n"),
    ).first()
    return int(row["p"] or 0), int(row["n"] or 0)


def balance_classes(df: DataFrame, seed: int = DEFAULT_SEED, label: str = "label",
                    buckets: int = BALANCE_BUCKETS) -> DataFrame:
    """Every click and exactly ``min(P, N)`` non-clicks; see :func:`balance_with_counts`."""
    return balance_with_counts(df, seed, label, buckets)[0]


def balance_with_counts(df: DataFrame, seed: int = DEFAULT_SEED, label: str = "label",
                        buckets: int = BALANCE_BUCKETS) -> tuple[DataFrame, int, int]:
    """Keep every click and exactly ``min(P, N)`` non-clicks: those with the smallest seeded
    content hash. No clicks gives no rows. Rows keep all their columns; ``label`` is unchanged.
    Returns (rows, P, N); the counts come from the same summary that finds the cut.

    The cut is found from a summary of at most ``buckets`` rows (non-clicks per hash bucket): all
    non-clicks in lower buckets are kept by a filter, and only the one bucket holding the cut is
    ranked, spread over many tasks. The input is read three times. Identical rows have identical hashes, so which copies are
    picked cannot change the result.
    """
    click = fx.is_click(label)
    h = content_hash(df, seed, "balance")
    bucket_bits = max(1, (buckets - 1).bit_length())
    keyed = df.withColumn("__click", click).withColumn("__h", h).withColumn(
        "__bucket", F.shiftrightunsigned(F.col("__h"), 64 - bucket_bits).cast("int")
    )
    summary = (
        keyed.groupBy("__bucket")
        .agg(F.count_if(F.col("__click")).alias("p"), F.count_if(~F.col("__click")).alias("n"))
        .collect()
    )
    positives = sum(int(r["p"]) for r in summary)
    negatives = sum(int(r["n"]) for r in summary)
    out_cols = list(df.columns)
    clicks = keyed.where(F.col("__click")).select(*out_cols)
    wanted = min(positives, negatives)
    if positives == 0:
        return clicks.where(F.lit(False)), positives, negatives
    if wanted == 0:
        return clicks, positives, negatives
    running = 0
    cut_bucket, remaining = None, 0
    for r in sorted(summary, key=lambda r: r["__bucket"]):
        n = int(r["n"])
        if running + n >= wanted:
            cut_bucket, remaining = int(r["__bucket"]), wanted - running
            break
        running += n
    result = keyed.where(F.col("__click") | (F.col("__bucket") < F.lit(cut_bucket))).select(*out_cols)
    if remaining > 0:
        second = content_hash(df, seed, "balance-order")
        # Ranking reads its rows twice; the bucket's few rows are written first, so the input isn't.
        cut_rows = materialize(keyed.where(~F.col("__click") & (F.col("__bucket") == F.lit(cut_bucket))).select(
            *out_cols, "__h", second.alias("__h2"), F.monotonically_increasing_id().alias("__tie")
        ))
        ranked = rank_within_groups(
            cut_rows, [], [F.col("__h"), F.col("__h2"), F.col("__tie")], out="__rank"
        )
        result = result.unionByName(ranked.where(F.col("__rank") < F.lit(remaining)).select(*out_cols))
    return result, positives, negatives


def balance_classes_sampled(df: DataFrame, seed: int = DEFAULT_SEED, label: str = "label") -> DataFrame:
    """Keep every click and each non-click independently with probability ``min(1, P / N)``.

    Each copy of a repeated row gets its own draw, from the row's contents, the copy number and the
    seed, so the draws do not depend on partitioning. Copies are first counted per distinct row
    (partial aggregation collapses them before the shuffle), then re-expanded and filtered.
    """
    positives, negatives = class_counts(df, label)
    rate = 1.0 if negatives == 0 else min(1.0, positives / negatives)
    cols = list(df.columns)
    clicks = df.where(fx.click_filter(label))
    grouped = df.where(fx.non_click_filter(label)).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    copies = F.col("__copies")
    # Ordinary rows re-expand their copies in place; a row with very many copies is first cut into
    # chunks that are spread over tasks, so no task generates a hot row's copies alone.
    small = grouped.where(copies <= F.lit(HOT_COPIES)).select(
        *cols, F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)).alias("__copy")
    )
    chunks = grouped.where(copies > F.lit(HOT_COPIES)).select(
        *cols, copies, F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((copies - 1) / HOT_COPIES))).alias("__chunk")
    )
    start = F.col("__chunk") * F.lit(HOT_COPIES)
    end = F.least(start + F.lit(HOT_COPIES), copies) - 1
    hot = chunks.repartition("__chunk", *cols).select(
        *cols, F.explode(F.sequence(start, end)).alias("__copy")
    )
    draw = unit_interval(
        F.xxhash64(F.lit("sample"), F.lit(seed), *[F.col(c) for c in cols],
                   *[F.col(c).isNull() for c in cols], F.col("__copy").cast("bigint"))
    )
    kept = small.unionByName(hot).where(draw < F.lit(rate)).select(*cols)
    return clicks.unionByName(kept)


def click_rate(df: DataFrame, label: str = "label") -> float | None:
    """Clicks over all rows, one aggregate; None for an empty table."""
    positives, negatives = class_counts(df, label)
    total = positives + negatives
    return positives / total if total else None


def class_weights(df: DataFrame, label: str = "label", weight: str = "weight",
                  rate: float | None = None) -> DataFrame:
    """Add ``weight``: the click rate r for non-clicks and 1 - r for clicks, so both classes weigh
    the same in total. r is one aggregate (or given) and enters the plan as a literal."""
    r = click_rate(df, label) if rate is None else rate
    r_col = F.lit(r).cast("double")
    return df.withColumn(
        weight, F.when(fx.is_click(label), F.lit(1.0) - r_col).otherwise(r_col)
    )
