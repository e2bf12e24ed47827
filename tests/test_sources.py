"""JSON-lines parsing, schema inference and CSV round trips on lines and values built here."""

import json
import tempfile

from clickcast.sources.csv import read_csv_strings, write_csv
from clickcast.sources.json_lines import infer_json_schema, parse_impression_lines
from clickcast.sources.schema import conform_impressions

# Made-up feed lines for the test, with the kinds of damage a landing feed shows.
LINES = [
    '{"impid":"a","bidFloor":2.5,"label":true,"size":[320,480],"timestamp":100,"os":"iOS"}',
    '{"impid":"b","bidfloor":"2.50","label":"TRUE","size":[1,null],"timestamp":"100","os":5}',
    '{"impid":"c","bidFloor":null,"bidfloor":3,"label":1,"size":"big","city":"Z\\u00fcrich"}',
    '{"impid":"d","label":"0","ext":{"gdpr":1},"deviceModel":"x"}',
    '{broken',
    "",
    "   ",
    '{"impid":"e","label":"maybe","timestamp":1.5,"size":[1.5,2]}',
]


def parsed(spark):
    df = spark.createDataFrame([(i, "f", line) for i, line in enumerate(LINES)], "line_no bigint, file string, line string")
    return {r.line_no: r for r in parse_impression_lines(df).collect()}


def test_typed_fields(spark):
    rows = parsed(spark)
    assert rows[0].bidFloor == 2.5 and rows[0].label is True and rows[0].size == [320, 480]
    assert rows[0].timestamp == 100 and rows[0].os == "iOS" and rows[0].corrupt is None
    assert rows[1].bidFloor == 2.5 and rows[1].label is True and rows[1].size == [1, None]
    assert rows[1].timestamp is None and rows[1].os is None
    assert rows[2].bidFloor is None and rows[2].label is True and rows[2].size is None
    assert rows[2].city == "Zürich"
    assert rows[3].label is False and rows[3].corrupt is None
    assert rows[7].label is None and rows[7].timestamp is None and rows[7].size is None


def test_corrupt_lines_keep_their_text(spark):
    rows = parsed(spark)
    for n in (4, 5, 6):
        assert rows[n].corrupt == LINES[n]
        assert rows[n].impid is None and rows[n].label is None


def test_schema_inference(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = {r.field: r.data_type for r in infer_json_schema(df).collect()}
    assert got["_corrupt_record"] == "string"
    assert got["bidFloor"] == "double" and got["bidfloor"] == "string"
    assert got["ext"] == "struct<gdpr:bigint>"
    assert got["label"] == "string" and got["os"] == "string"


def test_csv_round_trip(spark):
    # Made-up values chosen to break naive CSV writers.
    values = [("a,b", ' "quoted" ', "null", "  lead", "trail  "), ("é ü", None, "x\\y", "", "plain")]
    cols = ["v1", "v2", "v3", "v4", "v5"]
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in cols))
    path = tempfile.mkdtemp(prefix="clickcast-test-") + "/out"
    write_csv(df, path)
    write_csv(df, path)
    back = sorted(read_csv_strings(spark, path, cols).collect(), key=lambda r: json.dumps(list(r)))
    expected = sorted(values, key=lambda r: json.dumps(list(r)))
    for got, want in zip(back, expected):
        for g, w in zip(got, want):
            assert g == w or (w == "" and g is None)
    assert len(back) == 2


def test_json_reader_keeps_broken_lines_and_unknown_keys(spark):
    # Made-up feed: one good line, one broken line, one with a lower-case key and a text price.
    folder = tempfile.mkdtemp(prefix="clickcast-test-")
    with open(f"{folder}/part-0.jsonl", "w") as out:
        out.write('{"impid":"a","bidFloor":2.5,"label":true,"size":[320,480]}\n')
        out.write("{broken\n")
        out.write('{"impid":"b","bidfloor":3,"bidFloor":"4.5","label":"true"}\n')
    from clickcast.sources.json_lines import read_impressions_json

    df = read_impressions_json(spark, folder, with_corrupt=True)
    rows = {r.impid: r for r in df.collect()}
    assert df.count() == 3
    assert rows["a"].bidFloor == 2.5 and rows["a"].size == [320, 480]
    assert rows["b"].bidFloor == 4.5 and rows["b"].label is True
    assert rows[None].corrupt == "{broken"
    assert read_impressions_json(spark, folder).count() == 2


def test_only_exact_json_objects_and_plain_values_are_accepted(spark):
    # Made-up lines that probe the parser.
    lines = ['{"impid":"a"}', '{"impid":"b"} x', '{"impid":"c"}{"impid":"d"}', '[{"zzz":1}]', '{"impid":"e"}] [1', '{"impid":"f"},{}',
             '{"impid":"g","label":"0.0","bidFloor":"NaN"}', '{"impid":"h","label":"0","bidFloor":"1.5d"}',
             '{"impid":"i","label":"1.0","bidFloor":" 2.50 "}', '{"impid":"j","big":12345678901234567890}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    rows = {r.line_no: r for r in parse_impression_lines(df, keep=("line_no",)).collect()}
    assert [i for i, r in rows.items() if r.corrupt is not None] == [1, 2, 3, 4, 5]
    assert [(rows[i].label, rows[i].bidFloor) for i in (6, 7, 8)] == [(None, None), (False, None), (True, 2.5)]
    types = {r.field: r.data_type for r in infer_json_schema(df).collect()}
    assert types == {"impid": "string", "label": "string", "bidFloor": "string", "big": "double", "_corrupt_record": "string"}


def test_json_reader_keeps_other_fields_and_adds_no_label(spark):
    from clickcast.sources.json_lines import read_impressions_json

    folder = tempfile.mkdtemp()
    with open(f"{folder}/a.jsonl", "w") as f:  # made-up lines
        f.write('{"impid":"a","deviceModel":"m 1","ext":{"k":[1]}}\n{"impid":"b"}\n')
    df = read_impressions_json(spark, folder)
    assert "label" not in df.columns
    assert sorted((r.impid, r.deviceModel, r.ext) for r in df.collect()) == [("a", "m 1", '{"k":[1]}'), ("b", None, None)]


def test_schema_inference_lists_every_key(spark):
    # Made-up lines whose keys and values a reader could lose.
    lines = ['{"":5,"e":{},"d":[{}],"Foo":1,"foo":"x","n":null,"c":[],"m":[1,"a"],"b":{"z":null,"y x":{"BIGINT":2.5,"BIG: INT":[true]}}}',
             '{"e":null,"Foo":2.0,"b":{"z":1,"a":{}},"f":1e3,"i":7,"mix":1}', '{"mix":true}', "  "]
    got = {r.field: r.data_type for r in infer_json_schema(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    assert got == {"": "bigint", "e": "struct<>", "d": "array<struct<>>", "Foo": "double", "foo": "string", "n": "string", "c": "array<string>",
                   "m": "array<string>", "f": "double", "i": "bigint", "mix": "string",
                   "b": "struct<a:struct<>,y x:struct<BIG: INT:array<boolean>,BIGINT:double>,z:bigint>"}


def test_json_reader_keeps_keys_that_differ_by_case(spark):
    from clickcast.sources.json_lines import read_impressions_json

    folder = tempfile.mkdtemp()
    with open(f"{folder}/a.jsonl", "w") as f:  # made-up lines
        f.write('{"impid":"a","city":"x","City":"X","Foo":1,"foo":2,"bidFloor":1,"bidfloor":2,"Corrupt":"c","q\\"]":"odd","":"none"}\n')
        f.write('{"impid":"b","bidfloor":3}\n')
    a, b = read_impressions_json(spark, folder).orderBy("impid").collect()
    assert (a.city, a.City_2, a.Foo, a.foo_2, a.bidFloor, a.bidfloor_2, a.Corrupt_2, a['q"]'], a["_2"]) == (
        "x", "X", "1", "2", 1.0, "2", "c", "odd", "none")
    assert (b.bidFloor, b.bidfloor_2, b.City_2) == (3.0, None, None)


def test_conforming_wrong_types(spark):
    # Made-up rows with every field as text, as a careless export gives them.
    rows = [("a", "2.5", "TRUE ", "1772445600", "x"), ("b", "cheap", "0.0", "12.5 s", None), (None, None, "maybe", "", "y")]
    got = conform_impressions(spark.createDataFrame(rows, "impid string, bidFloor string, label string, timestamp string, own string"))
    assert [f.dataType.simpleString() for f in got.schema] == ["string", "double", "boolean", "bigint", "string"]
    assert [tuple(r) for r in got.collect()] == [("a", 2.5, True, 1772445600, "x"), ("b", None, False, None, None), (None, None, None, None, "y")]
    sizes = spark.createDataFrame([(["320", "x"],), (None,)], "size array<string>")
    assert [r.size for r in conform_impressions(sizes).collect()] == [[320, None], None]


def test_csv_keeps_line_breaks(spark):
    from clickcast.sources.csv import read_csv_strings, write_csv

    values = ["a\nb", "c\r\nd", 'q"\n"', " plain ", None]
    path = write_csv(spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "i string, v string"), tempfile.mkdtemp() + "/csv")
    assert [r.v for r in read_csv_strings(spark, path, ["i", "v"]).orderBy("i").collect()] == values
