"""JSON-lines impressions: typed parsing with a quarantine, and schema inference.

Lines are parsed with Spark's ``try_parse_json`` into a VARIANT, which keeps each value's JSON
kind (string, integer, decimal, boolean, array, object, null). That lets the typing rules below be
exact: a number written as text is not a string field, a missing key differs from a JSON null, and a
bad value nulls one field instead of spoiling the row. Everything stays in built-in expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.sources.schema import IMPRESSION_SCHEMA

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_KINDS = INTEGER_KINDS + ("FLOAT", "DOUBLE")
INTEGER_ARRAY_KINDS = tuple(f"ARRAY<{k}>" for k in INTEGER_KINDS + ("VOID",))
TRUE_TEXTS = ("true", "1", "1.0")
FALSE_TEXTS = ("false", "0")
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
CORRUPT = "corrupt"


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL(")


def _as_double(value: Column, kind: Column) -> Column:
    """A number, or text that reads as a number; anything else null."""
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))
        .when((kind == "STRING") & text.rlike(NUMBER_TEXT), text.try_cast("double"))
    )


def _as_long(value: Column, kind: Column) -> Column:
    """An integer; anything else (text, decimals, booleans) null."""
    return F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))


def _as_long_array(value: Column, kind: Column) -> Column:
    """A list of integers, null elements kept; anything else null."""
    return F.when(kind.isin(*INTEGER_ARRAY_KINDS), F.try_variant_get(value, "$", "array<bigint>"))


def _as_label(value: Column, kind: Column) -> Column:
    """JSON true/false; text true/1/1.0 or false/0 in any case; the numbers 1 and 0."""
    text = F.lower(F.try_variant_get(value, "$", "string"))
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when((kind == "STRING") & text.isin(*TRUE_TEXTS), F.lit(True))
        .when((kind == "STRING") & text.isin(*FALSE_TEXTS), F.lit(False))
        .when(_is_number(kind) & (number == 1.0), F.lit(True))
        .when(_is_number(kind) & (number == 0.0), F.lit(False))
    )


def _as_string(value: Column, kind: Column) -> Column:
    """Strings as written; numbers, booleans, lists and objects null."""
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def json_object(line: Column) -> Column:
    """The VARIANT of a line that is exactly one JSON object; null for any other line.

    The parser stops after the first value, so the line is parsed inside an array and inside an object:
    only a single value with nothing after it is valid in both. An object that repeats a key is not
    accepted, as it has no one value for that key.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
    value = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))), "$.v", "variant")
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def other_fields(line: Column) -> Column:
    """The top-level keys of a JSON object that no impression field is read from, with their values: text
    as it is, null as null, and anything else as JSON text without white space."""
    known = [f.name for f in IMPRESSION_SCHEMA.fields]
    values = F.from_json(line, "map<string,string>")
    has_price = F.map_contains_key(values, F.lit("bidFloor"))
    return F.map_filter(values, lambda key, _: ~key.isin(*known) & ((key != "bidfloor") | has_price))


def parse_impression_lines(lines: DataFrame, line_col: str = "line", keep=("line_no", "file"),
                           corrupt: str = CORRUPT, others: str | None = None) -> DataFrame:
    """One typed impression row per input line.

    A line that is empty, blank or not exactly one JSON object is corrupt: ``corrupt`` holds its text and
    every field is null. Keys match exactly (case-sensitive); a ``bidfloor`` key fills a missing
    ``bidFloor``; the other keys are ignored unless ``others`` names a column for them, a map as
    :func:`other_fields` gives it. Output columns: ``keep``, the impression fields in the order of the
    impression schema, ``others``, then ``corrupt``.
    """
    v = json_object(F.col(line_col))
    parsed = lines.select(*[F.col(c) for c in keep], F.col(line_col).alias("__line"), v.alias("__v"))
    obj = F.col("__v")
    is_object = obj.isNotNull()
    fields = []
    for f in IMPRESSION_SCHEMA.fields:
        value = F.try_variant_get(obj, f"$.{f.name}", "variant")
        if f.name == "bidFloor":
            alt = F.try_variant_get(obj, "$.bidfloor", "variant")
            value = F.when(value.isNotNull(), value).otherwise(alt)
        kind = _kind(value)
        if f.name == "bidFloor":
            typed = _as_double(value, kind)
        elif f.name == "timestamp":
            typed = _as_long(value, kind)
        elif f.name == "size":
            typed = _as_long_array(value, kind)
        elif f.name == "label":
            typed = _as_label(value, kind)
        else:
            typed = _as_string(value, kind)
        fields.append(F.when(is_object, typed).cast(f.dataType).alias(f.name))
    if others:
        fields.append(F.when(is_object, other_fields(F.col("__line"))).alias(others))
    return parsed.select(
        *[F.col(c) for c in keep],
        *fields,
        F.when(~is_object, F.col("__line")).alias(corrupt),
    )


# Type words in the text that describes a variant's schema. Field names stand before a colon.
_TYPE_WORDS = re.compile(r"`((?:[^`]|``)*)`(?=: )|([^\s`<>,:]+)(?=: )|([A-Z]+)(?:\(\d+,\s*\d+\))?|: |, ")
_TYPE_NAMES = {"OBJECT": "struct", "ARRAY": "array", "BIGINT": "bigint", "DOUBLE": "double", "DECIMAL": "double",
               "FLOAT": "double", "BOOLEAN": "boolean"}


def _short_type(schema: str) -> str:
    """A variant's schema in short type names: decimals are doubles, and nulls and mixed kinds strings."""

    def rename(found: re.Match) -> str:
        quoted, name, kind = found.groups()
        if quoted is not None or name is not None:
            return name or quoted.replace("``", "`")
        return _TYPE_NAMES.get(kind, "string") if kind else found[0].strip()

    return _TYPE_WORDS.sub(rename, schema)


def infer_json_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(field, data_type) of every top-level key of the lines that are JSON objects.

    Keys count as written, case included. Integers are bigint, decimals and integers too large for that
    double, mixed kinds string and nested objects structs with sorted fields. A row ``_corrupt_record``
    stands for the lines that are neither blank nor one JSON object. One aggregation finds all types.
    """
    text = F.col(line_col)
    parsed = lines.where(F.trim(F.regexp_replace(text, r"\s+", " ")) != "").select(json_object(text).alias("object"))
    broken = F.map_from_arrays(F.array(F.lit("_corrupt_record")), F.array(F.try_parse_json(F.lit('"text"'))))
    fields = parsed.select(F.explode(F.coalesce(F.col("object").cast("map<string,variant>"), broken)).alias("field", "value"))
    types = fields.groupBy("field").agg(F.schema_of_variant_agg("value").alias("data_type")).collect()  # one row a field
    return lines.sparkSession.createDataFrame([(r["field"], _short_type(r["data_type"])) for r in types], "field string, data_type string")


def column_names(keys: Iterable[str], taken: Iterable[str], case_sensitive: bool = False) -> dict[str, str]:
    """A column name for each key: the key itself, or the key and a number where another column would
    have the same name."""
    fold = str if case_sensitive else str.lower
    used, names = {fold(t) for t in taken}, {}
    for key in sorted(keys):
        name, n = key, 1
        while not name or fold(name) in used:
            n += 1
            name = f"{key}_{n}"
        used.add(fold(name))
        names[key] = name
    return names


def distinct_keys(others: DataFrame, column: str) -> list[str]:
    """All keys of a map column. They become column names, so there are few."""
    return [r["k"] for r in others.select(F.explode(F.map_keys(column)).alias("k")).distinct().collect()]


def has_key(lines: DataFrame, key: str, line_col: str = "line") -> bool:
    """Whether some line that is a JSON object has a top-level ``key``; stops at the first one."""
    text = F.col(line_col)
    return bool(lines.where(json_object(text).isNotNull() & F.array_contains(F.json_object_keys(text), key)).take(1))


def read_impressions_json(spark: SparkSession, path: str, with_corrupt: bool = False) -> DataFrame:
    """Typed impressions from JSON-lines files, parsed by :func:`parse_impression_lines`.

    Fields beyond the impression schema are kept as text, and ``label`` is there only if some line has
    it. Where the session takes two keys for one column name, as it does with ``City`` and ``city`` unless
    ``spark.sql.caseSensitive`` is set, the later one gets a number: ``City_2``. Lines that are not JSON
    objects are dropped unless ``with_corrupt``, which keeps them with their text in ``corrupt`` and every
    field null.
    """
    lines = spark.read.text(path)
    parsed = parse_impression_lines(lines, line_col="value", keep=(), others="__others")
    fields = [c for c in parsed.columns if c not in ("__others", CORRUPT)]
    exact = spark.conf.get("spark.sql.caseSensitive") == "true"
    names = column_names(distinct_keys(parsed, "__others"), [*fields, CORRUPT], exact)
    if not has_key(lines, "label", "value"):
        fields.remove("label")
    typed = parsed.select(*fields, *[F.try_element_at("__others", F.lit(k)).alias(n) for k, n in names.items()], CORRUPT)
    if with_corrupt:
        return typed
    return typed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
