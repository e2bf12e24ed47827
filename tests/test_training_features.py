"""The balanced training table: class counts and codes recomputed by brute force over its rows."""

from clickcast.functions.layout import FEATURE_COLUMNS
from clickcast.plans.features import training_features
from clickcast.sources.tables import read_table


def test_codes_are_ranks_over_the_output_rows(spark, sf0001):
    out = training_features(spark, sf0001).toPandas()
    imp = read_table(spark, sf0001, "impressions")
    clicks = imp.where("label").count()
    others = imp.count() - clicks
    assert (out["label"] == 1.0).sum() == clicks
    assert (out["label"] == 0.0).sum() == min(clicks, others)
    cleaned = spark.createDataFrame(out.drop(columns=["features"]))
    texts = {}
    for c in ("os", "appOrSite", "bidFloor", "publisher", "hour", "sizeReset", "media"):
        values = out[c].map(lambda v: None if v is None or v != v else str(int(v)) if c == "hour" else str(v))
        counts = values.dropna().value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        texts[c] = ({v: i for i, (v, _) in enumerate(ranked)}, len(ranked), values)
    for slot, c in enumerate(FEATURE_COLUMNS[:7]):
        codes, unseen, values = texts[c]
        expected = [float(codes.get(v, unseen)) if v is not None else float(unseen) for v in values]
        got = [f[slot] for f in out["features"]]
        assert got == expected, c
    assert cleaned.count() == len(out)
