"""The command line runs train and predict end to end on JSON lines and rejects bad arguments."""

import tempfile

import pytest

from clickcast.__main__ import main
from clickcast.sources.tables import read_table


def test_train_then_predict_from_json_lines(spark, sf0001, capsys):
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    read_table(spark, sf0001, "impressions").write.json(f"{base}/impressions")
    read_table(spark, sf0001, "bid_requests").write.json(f"{base}/requests")
    assert main(["train", "--input", f"{base}/impressions", "--output", f"{base}/model"]) == 0
    assert main(["predict", "--input", f"{base}/requests", "--output", f"{base}/out", "--model", f"{base}/model"]) == 0
    assert main(["test", "--input", f"{base}/impressions", "--output", f"{base}/test", "--model", f"{base}/model"]) == 0
    out = spark.read.option("header", "true").csv(f"{base}/out")
    assert out.count() == read_table(spark, sf0001, "bid_requests").count()
    assert out.columns[0] == "sizeReset" and out.columns[-1] == "label"
    assert '"command": "predict"' in capsys.readouterr().out


def test_bad_arguments_fail_before_reading(tmp_path):
    with pytest.raises(ValueError):
        main(["test", "--input", str(tmp_path / "missing"), "--output", str(tmp_path / "o")])
    with pytest.raises(SystemExit):
        main(["serve"])
    assert main(["help"]) == 0
