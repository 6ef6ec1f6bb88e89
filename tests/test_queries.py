"""Test the built-in queries that train no model against their DuckDB reference SQL."""

import json

import pytest

from pacelake.catalog import discover_queries
from pacelake.plans.timing.pace import QUANTILES
from pacelake.sql_definitions import has_sql, load_sql
from tests.support import computed_ahead, run_sql, get_selected_params

QUERIES = discover_queries()

# Query name -> (reference SQL name, columns that the reference SQL leaves unspecified).
SQL_REFERENCES = {name: (name, []) for name in QUERIES if has_sql(name)} | {
    "lap_stats_batch": ("lap_stats", ["line"]),
    "lap_stats_serving_load": ("served_driver_means", ["created_at"]),
    "lap_event_feed": ("lap_events", ["emitted_at"]),
    "post_event_feed": ("published_posts", ["processed_at"]),
    "post_sentiment_stream": ("post_documents", ["processed_at"]),
    "weather_record_feed": ("weather_records", ["record"]),
}
APPROXIMATE_QUERIES = ("lap_time_quantiles", "hashtag_reach_approx")

parametrize_on_nonempty_tables = pytest.mark.parametrize(
    "tables", ["awkward", "sample"]
)


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    with computed_ahead(
        run_query, get_selected_params(request, "name", "tables")
    ) as get_result:
        yield get_result


@parametrize_on_nonempty_tables
def test_formatted_lap_stats_line_matches_row_values(result_of, tables):
    for row in result_of("lap_stats_batch", tables).to_pylist():
        group_key, mean, fastest = row["line"].rsplit(",", 2)
        assert group_key == f"{row['driver']},{row['compound']}"
        assert mean[-4] == fastest[-4] == "."
        assert float(mean) == pytest.approx(row["avg_lap_time"], abs=0.000501)
        assert float(fastest) == pytest.approx(row["fastest_lap_time"], abs=0.000501)


@parametrize_on_nonempty_tables
def test_weather_records_preserve_all_fields(result_of, folders, tables):
    payloads = run_sql(
        folders[tables], "SELECT payload_id, payload FROM weather_payloads"
    ).to_pydict()
    payloads_by_id = dict(zip(payloads["payload_id"], payloads["payload"]))
    for row in result_of("weather_record_feed", tables).to_pylist():
        body = json.loads(payloads_by_id[row["payload_id"]])
        source_record = body["list"][row["period_no"] - 1] if row["period_no"] else body
        metadata = {
            "data_type": row["data_type"],
            "circuit_coords": {"lat": row["lat"], "lon": row["lon"]},
        }
        assert json.loads(row["record"]) == source_record | metadata
        assert row["record"].count('"data_type"') == 1


@parametrize_on_nonempty_tables
def test_lap_time_quantiles_are_within_rank_error_tolerance(result_of, folders, tables):
    def get_group_key(row):
        return row["season"], row["session_type"], row["compound"]

    times_by_group = {
        get_group_key(row): row["times"]
        for row in run_sql(folders[tables], load_sql("sorted_lap_times")).to_pylist()
    }
    estimates = result_of("lap_time_quantiles", tables).to_pylist()
    assert len(estimates) == len(times_by_group)
    for row in estimates:
        times = times_by_group[get_group_key(row)]
        assert (row["laps"], row["fastest_ms"]) == (len(times), times[0])
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, time in enumerate(times, start=1) if time == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(times)) for rank in ranks)
                <= 0.005 * len(times) + 1
            )
