"""Every query runs on empty tables and returns no rows (feeds configuration kept)."""

import os

import pytest

from reqscope.__main__ import available
from reqscope.plans.tables import SCHEMAS, read

KEEP_ROWS = {"traffic_forecast"}


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in SCHEMAS.items():
        if name == "feeds":
            read(spark, os.path.join(data_root, "sf0.001"), "feeds").write.parquet(f"{folder}/feeds.parquet")
        else:
            spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(available()))
def test_query_on_empty_tables(spark, empty_tables, name):
    rows = available()[name](spark, empty_tables).collect()
    assert rows == [] or name in KEEP_ROWS
