"""Shapes of physical plans: shuffles, Python steps and pruning."""

import os

import pytest

from reqscope.plans import queries as q
from tests.compare import plan_text


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _count(plan, word):
    return sum(1 for line in plan.splitlines() if line.strip().startswith("+- " + word) or line.strip().startswith(word + " ("))


@pytest.mark.parametrize("name", ["minute_report", "path_report", "tag_report", "cpu_load_by_host", "size_by_country"])
def test_reports_shuffle_once_after_a_partial_aggregate(spark, folder, name):
    plan = plan_text(getattr(q, name)(spark, folder))
    assert _count(plan, "Exchange") == 1
    assert _count(plan, "HashAggregate") == 2


def test_only_the_decoder_runs_python(spark, folder):
    plan = plan_text(q.requests_from_packets(spark, folder))
    assert _count(plan, "MapInArrow") == 1
    for word in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert word not in plan


def test_report_scans_read_only_needed_columns(spark, folder):
    plan = plan_text(q.minute_report(spark, folder))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "timers" not in schema and "tags" not in schema


def test_tag_report_filters_before_the_shuffle(spark, folder):
    plan = plan_text(q.tag_report(spark, folder))
    lines = [line.strip() for line in plan.splitlines()]
    assert lines.index(next(x for x in lines if x.startswith("+- Exchange"))) < lines.index(
        next(x for x in lines if x.startswith("+- Filter"))
    )
