"""Row-level feature jobs and the encoding jobs built on them.

The single-rule jobs (OS, label, band, hour, banner class, flags, media) are one projection over
the impression table each: no shuffle, fully code-generated. The encoding jobs fit a category
dictionary with one partially aggregated shuffle and apply it row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.functions.layout import FEATURE_COLUMNS, indexed_name
from clickcast.operators.cleaning import clean_impressions
from clickcast.plans import sql_fragments as sq
from clickcast.operators.encoding import encode_with_dictionary, feature_array, fit_category_dictionary
from clickcast.operators.sampling import (
    DEFAULT_SEED,
    balance_classes as balance_rows,
    balance_classes_sampled as sample_rows,
    class_weights as weight_rows,
    train_test_split as split_rows,
)
from clickcast.sources.schema import require_label
from clickcast.sources.tables import read_table, materialize


def _impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "impressions")


def normalize_os(spark: SparkSession, table_dir: str) -> DataFrame:
    """OS lower-cased to ios or android, anything else other; raw value kept as ``os_raw``."""
    imp = _impressions(spark, table_dir)
    return imp.select("impid", F.col("os").alias("os_raw"), fx.normalize_os("os").alias("os"))


def encode_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """The click label as 1.0/0.0 next to the raw boolean; a table without labels is an error."""
    imp = _impressions(spark, table_dir)
    require_label(imp)
    return imp.select("impid", F.col("label").alias("label_raw"), fx.encode_label("label").alias("label"))


def bid_floor_band(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bid floor price and its band."""
    imp = _impressions(spark, table_dir)
    return imp.select("impid", F.col("bidFloor").alias("bid_raw"), fx.bid_floor_band("bidFloor").alias("band"))


def hour_of_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Epoch-seconds timestamp and its UTC hour of day."""
    imp = _impressions(spark, table_dir)
    return imp.select("impid", F.col("timestamp").alias("ts_raw"), fx.hour_of_day("timestamp").alias("hour"))


def banner_size_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Banner size and its size class."""
    imp = _impressions(spark, table_dir)
    return imp.select("impid", "size", fx.banner_size_class("size").alias("sizeReset"))


def fill_media(spark: SparkSession, table_dir: str) -> DataFrame:
    """Media id with missing ones replaced by the text null."""
    imp = _impressions(spark, table_dir)
    return imp.select("impid", F.col("media").alias("media_raw"), fx.fill_media("media").alias("media"))


def interest_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 26 interest flags by substring matching."""
    imp = _impressions(spark, table_dir)
    flags = fx.interest_flags_substring("interests")
    return imp.select("impid", "interests", *[e.alias(n) for n, e in flags.items()])


def interest_flags_token(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 26 interest flags by whole category codes."""
    imp = _impressions(spark, table_dir)
    flags = fx.interest_flags_token("interests")
    return imp.select("impid", "interests", *[e.alias(n) for n, e in flags.items()])


def clean_impressions_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned impression table (one row per input row)."""
    return clean_impressions(_impressions(spark, table_dir))


def select_class_rows(spark: SparkSession, table_dir: str, wanted: float = 1.0) -> DataFrame:
    """Impressions of one class (1.0 clicks, 0.0 non-clicks); a filter that pushes into the scan."""
    imp = _impressions(spark, table_dir)
    rows = imp.where(fx.click_filter("label") if wanted == 1.0 else fx.non_click_filter("label"))
    return rows.select("impid", fx.encode_label("label").alias("label"), "publisher", "timestamp")


def class_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each impression with a class weight: the click rate for non-clicks, one minus it for clicks."""
    imp = _impressions(spark, table_dir).select("impid", "label")
    weighted = weight_rows(imp)
    return weighted.select("impid", fx.encode_label("label").alias("label"), "weight")


def balance_classes(spark: SparkSession, table_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every click and exactly min(clicks, non-clicks) non-clicks chosen by a seeded hash."""
    imp = _impressions(spark, table_dir)
    balanced = balance_rows(imp, seed=seed)
    return balanced.select("impid", fx.encode_label("label").alias("label"), "publisher", "timestamp")


def balance_classes_sampled(spark: SparkSession, table_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every click and a seeded Bernoulli sample of non-clicks at rate clicks / non-clicks."""
    imp = _impressions(spark, table_dir)
    sampled = sample_rows(imp, seed=seed)
    return sampled.select("impid", fx.encode_label("label").alias("label"), "publisher")


def train_test_split(spark: SparkSession, table_dir: str, train_share: float = 0.7,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Each impression's side, train or test, from its impid and the seed."""
    imp = _impressions(spark, table_dir)
    return split_rows(imp, train_share, seed).select("impid", "side")


def category_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Category codes of the 20 features fitted on every impression."""
    return fit_category_dictionary(clean_impressions(_impressions(spark, table_dir)))


def category_dictionary_capped(spark: SparkSession, table_dir: str, k: int = 100) -> DataFrame:
    """Category codes keeping each column's k commonest values."""
    return fit_category_dictionary(clean_impressions(_impressions(spark, table_dir)), max_categories=k)


def _coded_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    cleaned = clean_impressions(_impressions(spark, table_dir))
    return encode_with_dictionary(cleaned, fit_category_dictionary(cleaned))


def index_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each impression's 20 feature codes, from the dictionary fitted on all impressions."""
    coded = _coded_impressions(spark, table_dir)
    return coded.select("impid", *[indexed_name(c) for c in FEATURE_COLUMNS])


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each impression's 20 codes packed as one array in slot order."""
    coded = _coded_impressions(spark, table_dir)
    return coded.select("impid", feature_array().alias("features"))


CODED_COLUMNS = ("impid", "os", "appOrSite", "bidFloor", "publisher", "hour", "sizeReset", "media")


def training_features(spark: SparkSession, table_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The balanced, encoded training table: cleaned columns, label and the 20-code vector.

    Codes are fitted on the balanced rows themselves. The balanced, cleaned rows are written once to
    the shared checkpoint folder, so fitting and encoding read them instead of re-balancing.
    """
    imp = _impressions(spark, table_dir)
    require_label(imp)
    cleaned = materialize(clean_impressions(balance_rows(imp, seed=seed)))
    coded = encode_with_dictionary(cleaned, fit_category_dictionary(cleaned))
    return coded.select("impid", "label", *CODED_COLUMNS[1:], feature_array().alias("features"))


def scoring_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bid requests encoded with the codes fitted on all impressions; no label needed."""
    dictionary = fit_category_dictionary(clean_impressions(_impressions(spark, table_dir)))
    requests = clean_impressions(read_table(spark, table_dir, "bid_requests"))
    coded = encode_with_dictionary(requests, dictionary)
    return coded.select(*CODED_COLUMNS, feature_array().alias("features"))


def indexed_columns() -> list[str]:
    return [indexed_name(c) for c in FEATURE_COLUMNS]


# Reference SQL (DuckDB, over the tables as views) stating what each job returns.
_FLAGS = ", ".join(f"{sq.flag_substring_sql(n)} AS C{n}" for n in range(1, 27))
_TOKEN_FLAGS = ", ".join(f"{sq.flag_token_sql(n)} AS C{n}" for n in range(1, 27))
NORMALIZE_OS_SQL = f"SELECT impid, os AS os_raw, {sq.os_sql()} AS os FROM impressions"
ENCODE_LABEL_SQL = f"SELECT impid, label AS label_raw, {sq.label_sql()} AS label FROM impressions"
BID_FLOOR_BAND_SQL = f"SELECT impid, bidFloor AS bid_raw, {sq.band_sql()} AS band FROM impressions"
HOUR_OF_DAY_SQL = f"SELECT impid, timestamp AS ts_raw, {sq.hour_sql()} AS hour FROM impressions"
BANNER_SIZE_CLASS_SQL = f"SELECT impid, size, {sq.size_sql()} AS sizeReset FROM impressions"
FILL_MEDIA_SQL = f"SELECT impid, media AS media_raw, {sq.media_sql()} AS media FROM impressions"
INTEREST_FLAGS_SQL = f"SELECT impid, interests, {_FLAGS} FROM impressions"
INTEREST_FLAGS_TOKEN_SQL = f"SELECT impid, interests, {_TOKEN_FLAGS} FROM impressions"
CLEAN_IMPRESSIONS_SQL = sq.cleaned_sql("impressions")
SELECT_CLASS_ROWS_SQL = f"SELECT impid, {sq.label_sql()} AS label, publisher, timestamp FROM impressions WHERE label"
CLASS_WEIGHTS_SQL = (
    "WITH r AS (SELECT CAST(count(*) FILTER (WHERE label) AS DOUBLE) / count(*) AS rate FROM impressions) "
    f"SELECT impid, {sq.label_sql()} AS label, CASE WHEN label THEN 1 - rate ELSE rate END AS weight "
    "FROM impressions, r"
)
_DICTIONARY_COUNTS = (
    f"WITH c AS ({sq.cleaned_sql('impressions')}), v AS ("
    + " UNION ALL ".join(
        f"SELECT '{col}' AS column_name, CAST({col} AS VARCHAR) AS value FROM c" if col not in ("C1", "C2", "C6", "C7", "C8", "C9", "C12", "C14", "C17", "C18", "C19", "C20", "C22")
        else f"SELECT '{col}' AS column_name, CASE WHEN {col} = 1 THEN '1.0' ELSE '0.0' END AS value FROM c"
        for col in FEATURE_COLUMNS
    )
    + "), n AS (SELECT column_name, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) "
    "AS code FROM n) "
)
CATEGORY_DICTIONARY_SQL = _DICTIONARY_COUNTS + "SELECT column_name, value, count, code FROM r"
CATEGORY_DICTIONARY_CAPPED_SQL = _DICTIONARY_COUNTS + "SELECT column_name, value, count, code FROM r WHERE code < 100"
_FLAG_COLUMNS = tuple(c for c in FEATURE_COLUMNS if c.startswith("C"))


def _code_text(col: str, alias: str = "c") -> str:
    """A cleaned feature as the text the dictionary holds (hour 7 as '7', flag 1.0 as '1.0')."""
    if col in _FLAG_COLUMNS:
        return f"CASE WHEN {alias}.{col} = 1 THEN '1.0' ELSE '0.0' END"
    return f"CAST({alias}.{col} AS VARCHAR)"


def _code_sql(col: str) -> str:
    return (
        f"CAST(coalesce((SELECT code FROM r WHERE column_name = '{col}' AND value = {_code_text(col)}), "
        f"(SELECT count(*) FROM r WHERE column_name = '{col}')) AS DOUBLE)"
    )


INDEX_CATEGORIES_SQL = (
    _DICTIONARY_COUNTS.replace("WITH c AS (", "WITH c0 AS (", 1).replace("FROM c", "FROM c0")
    + f", c AS ({sq.cleaned_sql('impressions')}) SELECT impid, "
    + ", ".join(f"{_code_sql(col)} AS {indexed_name(col)}" for col in FEATURE_COLUMNS)
    + " FROM c"
)
ASSEMBLE_FEATURES_SQL = (
    _DICTIONARY_COUNTS.replace("WITH c AS (", "WITH c0 AS (", 1).replace("FROM c", "FROM c0")
    + f", c AS ({sq.cleaned_sql('impressions')}) SELECT impid, ["
    + ", ".join(_code_sql(col) for col in FEATURE_COLUMNS)
    + "] AS features FROM c"
)
SCORING_FEATURES_SQL = (
    _DICTIONARY_COUNTS.replace("WITH c AS (", "WITH c0 AS (", 1).replace("FROM c", "FROM c0")
    + f", c AS ({sq.cleaned_sql('bid_requests', with_label=False)}) SELECT impid, os, appOrSite, bidFloor, "
    "publisher, hour, sizeReset, media, ["
    + ", ".join(_code_sql(col) for col in FEATURE_COLUMNS)
    + "] AS features FROM c"
)
