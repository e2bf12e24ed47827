"""Physical plans: row rules and scoring stay narrow and JVM-side; scans read only what is used."""

import pytest

from clickcast.operators.cleaning import clean_impressions
from clickcast.operators.encoding import value_counts
from clickcast.operators.models import fit_click_model, score
from clickcast.operators.sampling import balance_classes
from clickcast.plans import features, reports
from clickcast.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_cleaning_has_no_shuffle_and_no_python(spark, sf0001):
    plan = plan_text(clean_impressions(read_table(spark, sf0001, "impressions")))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.fixture(scope="module")
def model(spark, sf0001):
    return fit_click_model(balance_classes(read_table(spark, sf0001, "impressions"))).pipeline


def test_scoring_is_a_projection(spark, sf0001, model):
    scored = score(model, read_table(spark, sf0001, "bid_requests"))
    plan = plan_text(scored.select("impid", "click_probability", "predicted"))
    # Small dictionaries of category codes are broadcast; no row of the requests moves.
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_scan_reads_only_used_columns(spark, sf0001):
    plan = plan_text(reports.click_rate_by_segment(spark, sf0001))
    assert "ReadSchema: struct<bidFloor:double,label:boolean,os:string,size:array<bigint>>" in plan


def test_class_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(features.select_class_rows(spark, sf0001))
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,true)]" in plan


def test_dictionary_aggregates_before_its_shuffle(spark, sf0001):
    cleaned = clean_impressions(read_table(spark, sf0001, "impressions"))
    plan = plan_text(value_counts(cleaned))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan
