"""Per-row rules on small rows built here, odd values included."""

from pyspark.sql import functions as F

from clickcast.functions import features as fx


def one_col(spark, values, type_):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def apply(spark, values, type_, expr):
    df = one_col(spark, values, type_)
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_normalize_os(spark):
    got = apply(spark, ["iOS", "ANDROID", "Windows", " ios", "", None, "IOS"], "string", fx.normalize_os)
    assert got == ["ios", "android", "other", "other", "other", "other", "ios"]


def test_encode_label(spark):
    assert apply(spark, [True, False, None], "boolean", fx.encode_label) == [1.0, 0.0, 0.0]


def test_bid_floor_band_edges(spark):
    got = apply(spark, [-1.0, 1.99, 2.0, 3.99, 4.0, 9.99, 10.0, None], "double", fx.bid_floor_band)
    assert got == ["<2", "<2", ">=2 & <4", ">=2 & <4", ">=4 & <10", ">=4 & <10", ">=10", "null"]


def test_hour_of_day_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = apply(spark, [0, 3599, 3600, 1496872800, -1, None], "bigint", fx.hour_of_day)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [0, 0, 1, 22, 23, None]


def test_banner_size_classes(spark):
    sizes = [
        [199, 199], [200, 200], [201, 201], [300, 300], [301, 301], [400, 400], [401, 401], [500, 500], [501, 501],
        [200, 50], [300, 50], [320, 50], [480, 320], [728, 90],
        [120, 240], [240, 400], [321, 480], [320, 480], [160, 600],
        None, [], [100], [320], [None, 600], [100, 100, 900],
    ]
    expected = [
        "small", "notNull", "medium", "medium", "mediumBig", "mediumBig", "littleBig", "littleBig", "big",
        "notNull", "large", "mediumlarge", "littlebiglarge", "biglarge",
        "height", "mediumheight", "littlebigheight", "320*480", "bigheight",
        "null", "notNull", "notNull", "mediumlarge", "bigheight", "small",
    ]
    assert apply(spark, sizes, "array<bigint>", fx.banner_size_class) == expected


def test_fill_media(spark):
    assert apply(spark, ["m1", "", "null", None], "string", fx.fill_media) == ["m1", "", "null", "null"]


INTEREST_CASES = [
    ("IAB1-2", [1], [1]),
    ("IAB1,IAB19", [1, 19], [1, 19]),
    ("IAB1", [], [1]),
    ("IAB7,IAB2", [7], [2, 7]),
    ("IAB12-3,IAB20", [12, 20], [12, 20]),
    ("IAB30", [3], []),
    ("iab7", [], []),
    ("", [], []),
    (None, [], []),
    ("IAB4-1, IAB5", [4, 5], [4, 5]),
]


def _flagged(spark, mode):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(INTEREST_CASES)], "i int, t string")
    flags = fx.interest_flags(F.col("t"), mode)
    rows = df.orderBy("i").select(*[e.alias(n) for n, e in flags.items()]).collect()
    return [[n for n in range(1, 27) if r[f"C{n}"] == 1.0] for r in rows]


def test_interest_flags_substring(spark):
    assert _flagged(spark, "substring") == [c[1] for c in INTEREST_CASES]


def test_interest_flags_token(spark):
    assert _flagged(spark, "token") == [c[2] for c in INTEREST_CASES]
