"""Reporting jobs over the impression table: click rates, profiles, drift and unseen values.

Each job is a function of ``(spark, table_dir)`` returning a DataFrame. All of them are scans with
one partially aggregated shuffle at most; small fixed lookups (the 30-row interest taxonomy) are
the only tables ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.functions.layout import FEATURE_COLUMNS, RAW_COLUMNS, SEGMENT_COLUMNS
from clickcast.operators.cleaning import clean_impressions
from clickcast.operators.ranking import rank_within_groups
from clickcast.plans import sql_fragments as sq
from clickcast.sources.tables import read_table


def _rates(grouped) -> DataFrame:
    clicks = F.count_if(fx.is_click("label"))
    return grouped.agg(F.count(F.lit(1)).alias("impressions"), clicks.alias("clicks")).withColumn(
        "click_rate", F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double"))
    )


def _event_day() -> Column:
    seconds = fx.epoch_seconds_lenient("timestamp")
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def click_rate_by_segment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per normalised OS, bid band and banner class."""
    imp = read_table(spark, table_dir, "impressions")
    seg = imp.select(
        fx.normalize_os("os").alias("os"),
        fx.bid_floor_band("bidFloor").alias("band"),
        fx.banner_size_class("size").alias("sizeReset"),
        "label",
    )
    return _rates(seg.groupBy("os", "band", "sizeReset"))


def click_rate_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per UTC hour of day (null hour for missing times)."""
    imp = read_table(spark, table_dir, "impressions")
    return _rates(imp.select(fx.hour_of_day("timestamp").alias("hour"), "label").groupBy("hour"))


def click_rate_by_interest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per interest category 1-26 (substring flags), with the
    category's code and name; categories without rows report zero.

    The 26 flags are summed in one aggregation (a row counts in every category it flags), then
    unpivoted; the taxonomy table is fixed-size and joined last.
    """
    imp = read_table(spark, table_dir, "impressions")
    flags = fx.interest_flags_substring("interests")
    click = fx.is_click("label")
    sums = imp.agg(
        *[F.sum(flags[f"C{n}"]).cast("bigint").alias(f"i{n}") for n in range(1, 27)],
        *[F.sum(F.when(click, flags[f"C{n}"]).otherwise(0.0)).cast("bigint").alias(f"c{n}") for n in range(1, 27)],
    )
    per_cat = sums.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("cat_no"),
                        F.coalesce(F.col(f"i{n}"), F.lit(0).cast("bigint")).alias("impressions"),
                        F.coalesce(F.col(f"c{n}"), F.lit(0).cast("bigint")).alias("clicks"),
                    )
                    for n in range(1, 27)
                ]
            )
        ).alias("r")
    ).select("r.*")
    cats = read_table(spark, table_dir, "interest_categories").where(
        ~F.coalesce(F.col("retired"), F.lit(False)) & F.col("cat_no").between(1, 26)
    ).select("cat_no", "code", "name")
    return (
        cats.join(F.broadcast(per_cat), "cat_no", "left")
        .select(
            F.col("cat_no").cast("int"),
            "code",
            "name",
            F.coalesce("impressions", F.lit(0).cast("bigint")).alias("impressions"),
            F.coalesce("clicks", F.lit(0).cast("bigint")).alias("clicks"),
        )
        .withColumn("click_rate", F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")))
    )


def top_publishers_by_clicks(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The k publishers with most clicks (ties: more impressions, then name), ranked 1..k.

    Per-publisher counts are partially aggregated; the top k is taken with a bounded sort
    (``TakeOrderedAndProject``), so no task ever sees more than k candidates per partition.
    """
    imp = read_table(spark, table_dir, "impressions").where(F.col("publisher").isNotNull())
    per_pub = _rates(imp.select("publisher", "label").groupBy("publisher"))
    order = [F.col("clicks").desc(), F.col("impressions").desc(), F.col("publisher").asc()]
    top = per_pub.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "publisher", "impressions", "clicks", "click_rate",
    )


def class_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, clicks and click rate of the labelled impressions, in one aggregation."""
    imp = read_table(spark, table_dir, "impressions")
    return imp.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fx.is_click("label")).alias("positives")
    ).withColumn("rate", F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")))


def _stack(df: DataFrame, columns, value_type: str = "string") -> DataFrame:
    """(column_name, value) for every row and column; values cast to text."""
    return df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")


def category_cardinality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct non-null values and presence of nulls per model feature, plus the bins the tree
    learners need (row ``*``: max(350, largest count + 1)).

    Distinct (column, value) pairs are found with one partially aggregated group-by over the stacked
    columns; the counting after it touches only distinct pairs.
    """
    cleaned = clean_impressions(read_table(spark, table_dir, "impressions"))
    pairs = _stack(cleaned, FEATURE_COLUMNS).groupBy("column_name", "value").agg(F.lit(1).alias("one"))
    per_col = pairs.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )
    needed = per_col.agg(
        F.lit("*").alias("column_name"),
        F.greatest(F.lit(350).cast("bigint"), F.max("distinct_values") + 1).alias("distinct_values"),
        F.lit(None).cast("boolean").alias("has_null"),
    )
    return per_col.unionByName(needed)


def _distinct_text(df: DataFrame, column: str):
    """A value as text for distinct counting; -0.0 and 0.0 count as one number."""
    value = F.col(column)
    if df.schema[column].dataType.typeName() in ("double", "float"):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return value.cast("string")


def column_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every raw impression column.

    Exact distinct counts come from one group-by over stacked (column, value) pairs; values are
    compared as text (arrays as ``[a, b]``, so element by element).
    """
    imp = read_table(spark, table_dir, "impressions")
    cols = [c for c in RAW_COLUMNS if c in imp.columns]
    totals = imp.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
    )
    stacked = imp.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), _distinct_text(imp, c).alias("value"))
                    for c in cols
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    distinct = stacked.groupBy("column_name", "value").agg(F.lit(1).alias("one")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    nulls = totals.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls")) for c in cols])).alias("n"),
    ).select("n.column_name", "rows", "n.nulls")
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0).cast("bigint")).alias("distinct_values")
    )


def interest_mode_mismatch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per category 1-26: rows flagged only by substring matching, only by whole-code matching,
    and by both. One aggregation over the table."""
    imp = read_table(spark, table_dir, "impressions")
    sub = fx.interest_flags_substring("interests")
    tok = fx.interest_flags_token("interests")
    aggs = []
    for n in range(1, 27):
        s = sub[f"C{n}"] == 1.0
        t = tok[f"C{n}"] == 1.0
        aggs += [
            F.count_if(s & ~t).alias(f"s{n}"),
            F.count_if(~s & t).alias(f"t{n}"),
            F.count_if(s & t).alias(f"b{n}"),
        ]
    sums = imp.agg(*aggs)
    return sums.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("cat_no"),
                        F.col(f"s{n}").alias("substring_only"),
                        F.col(f"t{n}").alias("token_only"),
                        F.col(f"b{n}").alias("both"),
                    )
                    for n in range(1, 27)
                ]
            )
        ).alias("r")
    ).select("r.*")


SHIFT_COLUMNS = ("os", "appOrSite", "bidFloor", "hour", "sizeReset", "media", "exchange", "type")


def category_shift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each cleaned value in training impressions and in bid requests, and the shift
    between them. Null is a value of its own. Two partially aggregated counts, one full outer join
    on (column, value) -- the joined tables hold distinct values only.
    """
    def counts(name: str) -> tuple[DataFrame, DataFrame]:
        raw = read_table(spark, table_dir, name)
        cleaned = clean_impressions(raw, keep=("impid", "exchange", "type"))
        per_value = _stack(cleaned, SHIFT_COLUMNS).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        return per_value, raw.agg(F.count(F.lit(1)).alias("total"))

    train, train_total = counts("impressions")
    score, score_total = counts("bid_requests")
    t_total = train_total.first()["total"]
    s_total = score_total.first()["total"]
    joined = train.alias("t").join(
        score.alias("s"),
        (F.col("t.column_name") == F.col("s.column_name")) & F.col("t.value").eqNullSafe(F.col("s.value")),
        "full_outer",
    )
    t_share = F.coalesce(F.col("t.n").cast("double") / F.lit(float(t_total) if t_total else None), F.lit(0.0))
    s_share = F.coalesce(F.col("s.n").cast("double") / F.lit(float(s_total) if s_total else None), F.lit(0.0))
    return joined.select(
        F.coalesce(F.col("t.column_name"), F.col("s.column_name")).alias("column_name"),
        F.when(F.col("t.column_name").isNotNull(), F.col("t.value")).otherwise(F.col("s.value")).alias("value"),
        t_share.alias("train_share"),
        s_share.alias("score_share"),
        (s_share - t_share).alias("shift"),
    )


def category_shift_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each day's share of every feature value in the bid requests, against its share in training, and
    whether the value is new that day. Besides the model's features it follows ``os_raw``, the
    operating system as sent, where new variants show first.

    Rows collapse to counts per day and value before anything is joined or sorted.
    """
    columns = (*FEATURE_COLUMNS, "os_raw")

    def counts(name: str) -> tuple[DataFrame, DataFrame]:
        raw = read_table(spark, table_dir, name)
        raw = raw.withColumns({"os_raw": F.col("os"), "event_day": _event_day()})
        cleaned = clean_impressions(raw, keep=("os_raw", "event_day"))
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        return raw, cleaned.select("event_day", F.inline(pairs))

    train_rows, train_values = counts("impressions")
    asked_rows, asked_values = counts("bid_requests")
    train_total = train_rows.count()
    train = train_values.groupBy("column_name", "value").agg(F.count("*").alias("n")).alias("t")
    days = asked_rows.groupBy("event_day").agg(F.count("*").alias("day_rows")).alias("d")
    asked = asked_values.groupBy("event_day", "column_name", "value").agg(F.count("*").alias("requests"))
    # One row a day and value is left by now, so these groups are no larger than the number of days.
    first_day = F.min("event_day").over(Window.partitionBy("column_name", "value"))
    asked = asked.withColumn("first_day", first_day).alias("a")
    day_share = F.col("requests") / F.col("day_rows")
    train_share = F.coalesce(F.try_divide(F.col("t.n").cast("double"), F.lit(float(train_total))), F.lit(0.0))
    is_new = F.col("t.n").isNull() & (F.col("a.event_day") == F.col("first_day"))
    return asked.join(days, F.col("a.event_day").eqNullSafe(F.col("d.event_day"))).join(
        train, (F.col("a.column_name") == F.col("t.column_name")) & F.col("a.value").eqNullSafe(F.col("t.value")), "left"
    ).select(
        "a.event_day", "a.column_name", "a.value", "requests", day_share.alias("day_share"),
        train_share.alias("train_share"), (day_share - train_share).alias("shift"),
        F.when(F.col("a.event_day").isNotNull(), is_new).alias("is_new"),
    )


def click_rate_by_exposure(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click rate of users' first, second, third ... impression of a day, for setting a frequency cap.

    Re-deliveries of an impression count once, at its earliest time, as clicked when any of them was.
    Exposures are numbered by the distributed ranking, so a robot's day does not meet in one task.
    """
    imp = read_table(spark, table_dir, "impressions").dropna(subset=["user", "impid"])
    late = F.col("timestamp") >= F.lit(fx.MILLISECOND_EPOCH_FLOOR)
    seconds = F.when(late, F.col("timestamp") / 1000).otherwise(F.col("timestamp").cast("double"))
    shown = imp.groupBy("user", "impid").agg(
        F.min(seconds).alias("seconds"), F.max(F.coalesce(fx.is_click("label"), F.lit(False))).alias("label"))
    shown = shown.where("seconds is not null").withColumn("day", F.floor(F.col("seconds") / 86400))
    ranked = rank_within_groups(shown, ["user", "day"], [F.col("seconds"), F.col("impid")])
    return _rates(ranked.groupBy((F.col("rank") + 1).cast("bigint").alias("exposure_no")))


def unseen_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned values present in bid requests but in no training impression, with their row counts.

    A left anti join on (column, value) between two partially aggregated value tables.
    """
    def values(name: str) -> DataFrame:
        cleaned = clean_impressions(read_table(spark, table_dir, name))
        return _stack(cleaned, SEGMENT_COLUMNS).where(F.col("value").isNotNull())

    seen = values("impressions").groupBy("column_name", "value").agg(F.lit(1).alias("one")).drop("one")
    asked = values("bid_requests").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return asked.join(seen, ["column_name", "value"], "left_anti")


def click_rate_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per UTC event day; rows without a timestamp form a day of
    their own (null). Values too large to be seconds are read as milliseconds, so a feed that
    mixes the two units still lands on real days. One partially aggregated group-by."""
    imp = read_table(spark, table_dir, "impressions")
    return _rates(imp.select(_event_day().alias("day"), "label").groupBy("day"))


SKEW_COLUMNS = ("publisher", "user", "impid", "media", "city", "exchange")


def key_skew_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each key-like column: rows, distinct non-null values, the commonest non-null value, its
    row count and its share of all rows. Shows which keys a join or aggregation on that column
    must treat as hot.

    Per-value counts come from one partially aggregated group-by over stacked (column, value)
    pairs; the commonest value per column is a ``max_by``, so no column's values meet in one task.
    """
    imp = read_table(spark, table_dir, "impressions")
    total = imp.count()
    counts = _stack(imp, SKEW_COLUMNS).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.max_by(F.struct("value", "n"), F.struct(F.col("n"), F.col("value"))).alias("top"),
    )
    return per_col.select(
        "column_name",
        F.lit(total).cast("bigint").alias("rows"),
        "distinct_values",
        F.col("top.value").alias("top_value"),
        F.col("top.n").alias("top_rows"),
        (F.col("top.n") / F.lit(float(total) if total else None)).alias("top_share"),
    )


# Reference SQL (DuckDB, over the tables as views) stating what each report returns.
_SQL_RATE = (
    "count(*) AS impressions, count(*) FILTER (WHERE label) AS clicks, "
    "CAST(count(*) FILTER (WHERE label) AS DOUBLE) / count(*) AS click_rate"
)
CLICK_RATE_BY_SEGMENT_SQL = (
    f"SELECT {sq.os_sql()} AS os, {sq.band_sql()} AS band, {sq.size_sql()} AS sizeReset, {_SQL_RATE} "
    "FROM impressions GROUP BY ALL"
)
CLICK_RATE_BY_HOUR_SQL = f"SELECT {sq.hour_sql()} AS hour, {_SQL_RATE} FROM impressions GROUP BY ALL"
CLICK_RATE_BY_INTEREST_SQL = (
    "WITH f AS (SELECT label, " + ", ".join(f"{sq.flag_substring_sql(n)} AS C{n}" for n in range(1, 27))
    + " FROM impressions), per AS ("
    + " UNION ALL ".join(
        f"SELECT {n} AS cat_no, CAST(sum(C{n}) AS BIGINT) AS impressions, "
        f"CAST(sum(CASE WHEN label THEN C{n} ELSE 0 END) AS BIGINT) AS clicks FROM f" for n in range(1, 27)
    )
    + ") SELECT CAST(c.cat_no AS INTEGER) AS cat_no, c.code, c.name, coalesce(p.impressions, 0) AS impressions, "
    "coalesce(p.clicks, 0) AS clicks, CAST(p.clicks AS DOUBLE) / nullif(p.impressions, 0) AS click_rate "
    "FROM interest_categories c LEFT JOIN per p ON c.cat_no = p.cat_no "
    "WHERE NOT coalesce(c.retired, false) AND c.cat_no BETWEEN 1 AND 26"
)
TOP_PUBLISHERS_BY_CLICKS_SQL = (
    f"WITH p AS (SELECT publisher, {_SQL_RATE} FROM impressions WHERE publisher IS NOT NULL GROUP BY publisher) "
    "SELECT CAST(row_number() OVER (ORDER BY clicks DESC, impressions DESC, publisher) AS INTEGER) AS rank, * "
    "FROM p ORDER BY clicks DESC, impressions DESC, publisher LIMIT 20"
)
CLASS_BALANCE_SQL = (
    "SELECT count(*) AS rows, count(*) FILTER (WHERE label) AS positives, "
    "CAST(count(*) FILTER (WHERE label) AS DOUBLE) / nullif(count(*), 0) AS rate FROM impressions"
)
INTEREST_MODE_MISMATCH_SQL = (
    "WITH f AS (SELECT "
    + ", ".join(f"{sq.flag_substring_sql(n)} AS s{n}, {sq.flag_token_sql(n)} AS t{n}" for n in range(1, 27))
    + " FROM impressions) "
    + " UNION ALL ".join(
        f"SELECT {n} AS cat_no, count(*) FILTER (WHERE s{n} = 1 AND t{n} = 0) AS substring_only, "
        f"count(*) FILTER (WHERE s{n} = 0 AND t{n} = 1) AS token_only, "
        f"count(*) FILTER (WHERE s{n} = 1 AND t{n} = 1) AS both FROM f" for n in range(1, 27)
    )
)
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM impressions"
    for c in RAW_COLUMNS
)
UNSEEN_CATEGORIES_SQL = (
    f"WITH t AS ({sq.cleaned_sql('impressions')}), r AS ({sq.cleaned_sql('bid_requests', with_label=False)}), "
    "tv AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM t" for c in SEGMENT_COLUMNS
    ) + "), rv AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM r" for c in SEGMENT_COLUMNS
    ) + ") SELECT column_name, value, count(*) AS rows FROM rv WHERE value IS NOT NULL "
    "AND (column_name, value) NOT IN (SELECT (column_name, value) FROM tv WHERE value IS NOT NULL) "
    "GROUP BY column_name, value"
)


def _feature_text_sql(col: str) -> str:
    """A cleaned feature as text, as the jobs compare it (flags as '1.0'/'0.0', hour as '7')."""
    if col.startswith("C"):
        return f"CASE WHEN {col} = 1 THEN '1.0' ELSE '0.0' END"
    return f"CAST({col} AS VARCHAR)"


CATEGORY_CARDINALITY_SQL = (
    f"WITH c AS ({sq.cleaned_sql('impressions')}), v AS ("
    + " UNION ALL ".join(f"SELECT '{col}' AS column_name, {_feature_text_sql(col)} AS value FROM c" for col in FEATURE_COLUMNS)
    + "), per AS (SELECT column_name, count(DISTINCT value) AS distinct_values, bool_or(value IS NULL) AS has_null "
    "FROM v GROUP BY column_name) SELECT * FROM per UNION ALL "
    "SELECT '*', greatest(350, max(distinct_values) + 1), CAST(NULL AS BOOLEAN) FROM per"
)
CATEGORY_SHIFT_SQL = (
    f"WITH t AS ({sq.cleaned_sql('impressions').replace('SELECT impid,', 'SELECT impid, exchange, type,', 1)}), "
    f"r AS ({sq.cleaned_sql('bid_requests', with_label=False).replace('SELECT impid,', 'SELECT impid, exchange, type,', 1)}), "
    "tv AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM t" for c in SHIFT_COLUMNS)
    + "), rv AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM r" for c in SHIFT_COLUMNS)
    + "), tn AS (SELECT column_name, value, count(*) AS n FROM tv GROUP BY ALL), "
    "rn AS (SELECT column_name, value, count(*) AS n FROM rv GROUP BY ALL), "
    "tt AS (SELECT count(*) AS total FROM impressions), rt AS (SELECT count(*) AS total FROM bid_requests), "
    "j AS (SELECT coalesce(tn.column_name, rn.column_name) AS column_name, "
    "CASE WHEN tn.column_name IS NOT NULL THEN tn.value ELSE rn.value END AS value, "
    "coalesce(CAST(tn.n AS DOUBLE) / (SELECT total FROM tt), 0.0) AS train_share, "
    "coalesce(CAST(rn.n AS DOUBLE) / (SELECT total FROM rt), 0.0) AS score_share "
    "FROM tn FULL OUTER JOIN rn ON tn.column_name = rn.column_name AND tn.value IS NOT DISTINCT FROM rn.value) "
    "SELECT column_name, value, train_share, score_share, score_share - train_share AS shift FROM j"
)
_SQL_DAY = (
    "CAST(DATE '1970-01-01' + to_days(CAST(floor(CASE WHEN timestamp >= 100000000000 THEN floor(timestamp / 1000) "
    "ELSE timestamp END / 86400) AS INTEGER)) AS DATE)"
)
CLICK_RATE_BY_DAY_SQL = f"SELECT {_SQL_DAY} AS day, {_SQL_RATE} FROM impressions GROUP BY ALL"
CATEGORY_SHIFT_BY_DAY_SQL = (
    f"WITH t AS ({sq.cleaned_sql('impressions').replace('SELECT impid,', 'SELECT os AS os_raw,', 1)}), "
    "r AS (" + sq.cleaned_sql('bid_requests', with_label=False).replace(
        'SELECT impid,', f'SELECT os AS os_raw, {_SQL_DAY} AS event_day,', 1) + "), "
    "tv AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM t" for c in (*FEATURE_COLUMNS, "os_raw"))
    + "), rv AS (" + " UNION ALL ".join(
        f"SELECT event_day, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM r" for c in (*FEATURE_COLUMNS, "os_raw"))
    + "), tn AS (SELECT column_name, value, count(*) / (SELECT count(*) FROM t) AS share FROM tv GROUP BY ALL), "
    "d AS (SELECT event_day, count(*) AS n FROM r GROUP BY ALL), "
    "rn AS (SELECT event_day, column_name, value, count(*) AS n FROM rv GROUP BY ALL) "
    "SELECT rn.event_day, rn.column_name, rn.value, rn.n, rn.n / d.n, coalesce(tn.share, 0), rn.n / d.n - coalesce(tn.share, 0), "
    "CASE WHEN rn.event_day IS NOT NULL THEN tn.share IS NULL AND NOT EXISTS (SELECT 1 FROM rn e WHERE e.event_day < rn.event_day "
    "AND e.column_name = rn.column_name AND e.value IS NOT DISTINCT FROM rn.value) END "
    "FROM rn JOIN d ON rn.event_day IS NOT DISTINCT FROM d.event_day "
    "LEFT JOIN tn ON tn.column_name = rn.column_name AND tn.value IS NOT DISTINCT FROM rn.value"
)
CLICK_RATE_BY_EXPOSURE_SQL = (
    "WITH e AS (SELECT \"user\", impid, min(CASE WHEN timestamp >= 100000000000 THEN timestamp / 1000 ELSE timestamp END) AS s, "
    "coalesce(bool_or(label), false) AS label FROM impressions WHERE \"user\" IS NOT NULL AND impid IS NOT NULL GROUP BY ALL), "
    "n AS (SELECT label, row_number() OVER (PARTITION BY \"user\", floor(s / 86400) ORDER BY s, impid) AS exposure_no "
    "FROM e WHERE s IS NOT NULL) "
    f"SELECT exposure_no, {_SQL_RATE} FROM n GROUP BY ALL"
)
KEY_SKEW_REPORT_SQL = (
    "WITH v AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM impressions" for c in SKEW_COLUMNS)
    + "), n AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value DESC) AS rk, "
    "count(*) OVER (PARTITION BY column_name) AS distinct_values FROM n) "
    "SELECT column_name, (SELECT count(*) FROM impressions) AS rows, distinct_values, value AS top_value, n AS top_rows, "
    "CAST(n AS DOUBLE) / (SELECT count(*) FROM impressions) AS top_share FROM r WHERE rk = 1"
)
