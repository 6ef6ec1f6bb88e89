"""Tests that queries still match their reference SQL when forced onto their large-table code paths."""

import pytest

from pacelake.operators.joins import BROADCAST_CONF_KEY, fits_broadcast
from tests.support import (
    computed_ahead,
    get_selected_params,
    session_settings,
    create_df,
)
from tests.test_queries import QUERIES

LARGE_SCALE_CONF = {
    BROADCAST_CONF_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    session = spark.newSession()

    def run_query(name):
        return QUERIES[name](session, folders["sample"]).toArrow()

    with session_settings(session, LARGE_SCALE_CONF), computed_ahead(
        run_query, get_selected_params(request, "name")
    ) as get_result:
        yield get_result


def test_string_length_counts_toward_broadcast_threshold(spark):
    with session_settings(spark, {BROADCAST_CONF_KEY: "100"}):
        assert fits_broadcast(create_df(spark, [("a",), (None,)], "word string"))
        assert not fits_broadcast(create_df(spark, [("a" * 100,)], "word string"))
