"""Category codes: fit a frequency-ranked dictionary per feature column and apply it.

The dictionary is computed as a DataFrame: the feature columns are stacked into (column, value)
pairs, counted with partial aggregation (so hot values cost nothing extra) and ranked by falling
count, ties by value, with the distributed ranking helper. It stays a table, also inside a saved
model; only the entries of columns with a fixed set of values are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.layout import FEATURE_COLUMNS, indexed_name
from clickcast.operators.ranking import rank_within_groups
from clickcast.sources.tables import materialize

# Features whose values have no fixed set. Their codes are frequency ranks and enter the trees as
# numbers, at any data size, so a split reads "among the t commonest values". MLlib's search over a
# category takes time with the square of its codes.
OPEN_COLUMNS = ("publisher", "media", "appOrSite")
DICTIONARY_FOLDER = "dictionary"
# Largest per-column dictionary joined by broadcast when encoding a table; larger ones shuffle.
BROADCAST_CODES = 100_000


def value_counts(cleaned: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(column_name, value, count) for every non-null value of every column, values as text."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    ).alias("pair")
    pairs = cleaned.select(stacked).select("pair.column_name", "pair.value").where(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def fit_category_dictionary(cleaned: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS,
                            max_categories: int | None = None, slices: int | None = None) -> DataFrame:
    """The category dictionary: (column_name, value, count, code).

    ``code`` ranks a column's values by falling count, ties by value (byte order), commonest 0.
    With ``max_categories`` = k only codes 0..k-1 are kept; the rest share the unseen code k.
    Null and unseen values take the column's number of kept values.
    """
    counts = value_counts(cleaned, columns)
    ranked = rank_within_groups(
        counts, ["column_name"], [F.col("count").desc(), F.col("value").asc()], out="code", slices=slices
    )
    if max_categories is not None:
        ranked = ranked.where(F.col("code") < F.lit(int(max_categories)))
    return ranked.select("column_name", "value", "count", "code")


def known_values(dictionary: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> list[int]:
    """How many values the dictionary knows per column. Only these counts reach the driver."""
    counts = {r["column_name"]: r["n"] for r in dictionary.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    return [counts.get(c, 0) for c in columns]


def apply_codes(rows: DataFrame, dictionary: DataFrame, known: Sequence[int], columns: Sequence[str] = FEATURE_COLUMNS,
                inputs: Sequence[str] | None = None, broadcast_codes: int = BROADCAST_CODES) -> DataFrame:
    """Add ``<name>_indexed`` codes to ``rows``, read from ``inputs`` (by default ``columns``).

    Columns with a fixed set of values are looked up in small literal maps. Each of
    :data:`OPEN_COLUMNS` is joined with its part of the dictionary: by broadcast up to
    ``broadcast_codes`` entries, by key beyond, where adaptive execution splits hot values. Null and
    unseen values get the column's count of known values. Codes of fixed columns carry the metadata
    that makes trees treat them as categories.
    """
    maps: dict[str, list] = {c: [] for c in columns if c not in OPEN_COLUMNS}
    for r in dictionary.where(F.col("column_name").isin(list(maps))).select("column_name", "value", "code").collect():
        maps[r["column_name"]] += [F.lit(r["value"]), F.lit(float(r["code"]))]
    out, added = rows, {}
    for c, source, n in zip(columns, inputs or columns, known):
        text = F.col(source).cast("string")
        if c in maps:
            code = F.try_element_at(F.create_map(*maps[c]), text) if maps[c] else F.lit(None).cast("double")
            about = {"ml_attr": {"type": "nominal", "num_vals": n + 1}}
        else:
            codes = dictionary.where(F.col("column_name") == c).select(
                F.col("value").alias(f"__value_{c}"), F.col("code").cast("double").alias(f"__code_{c}"))
            out = out.join(F.broadcast(codes) if n <= broadcast_codes else codes, text == F.col(f"__value_{c}"), "left")
            code, about = F.col(f"__code_{c}"), {}
        added[indexed_name(c)] = F.coalesce(code, F.lit(float(n))).alias(indexed_name(c), metadata=about)
    return out.select(*[F.col(f"`{c}`") for c in rows.columns], *added.values())


class CategoryCodes(Transformer, MLWritable, MLReadable):
    """Pipeline stage that applies a fitted dictionary (see :func:`apply_codes`).

    The dictionary stays a table: saving the stage writes it as Parquet beside the stage's
    parameters, and scoring joins it from there, so its size is not limited by the driver.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to encode", typeConverter=TypeConverters.toListString)
    columns = Param(Params._dummy(), "columns", "their names in the dictionary", typeConverter=TypeConverters.toListString)
    known = Param(Params._dummy(), "known", "known values per column", typeConverter=TypeConverters.toListInt)

    def __init__(self, dictionary: DataFrame | None = None, saved_in: str | None = None, **params):
        super().__init__()
        self.dictionary, self.saved_in = dictionary, saved_in
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_codes(dataset, self.dictionary, self.getOrDefault(self.known), self.getOrDefault(self.columns),
                           self.getOrDefault(self.inputCols))

    def write(self) -> MLWriter:
        return _CodesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CodesReader()


class _CodesWriter(MLWriter):
    def __init__(self, stage: CategoryCodes):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.dictionary.write.parquet(f"{path}/{DICTIONARY_FOLDER}")


class _CodesReader(MLReader):
    def load(self, path: str) -> CategoryCodes:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = CategoryCodes(self.sparkSession.read.parquet(f"{path}/{DICTIONARY_FOLDER}"), path)
        stage._resetUid(about["uid"])
        DefaultParamsReader.getAndSetParams(stage, about)
        return stage


def feature_array(columns: Sequence[str] = FEATURE_COLUMNS):
    """The codes as an ``array<double>`` in slot order, for tabular output."""
    return F.array(*[F.col(indexed_name(c)).cast("double") for c in columns])


def encode_with_dictionary(cleaned: DataFrame, dictionary: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS,
                           broadcast_codes: int = BROADCAST_CODES) -> DataFrame:
    """Add ``<name>_indexed`` codes to ``cleaned``, exactly as a saved model gives them."""
    dictionary = materialize(dictionary)  # several lookups read it
    return apply_codes(cleaned, dictionary, known_values(dictionary, columns), columns, broadcast_codes=broadcast_codes)
