"""Test edge cases in weather API payloads. All payloads are synthetic."""

import json

from pyspark.sql import functions as F

from pacelake.plans.weather import payloads, reports
from pacelake.schemas import WEATHER_PAYLOADS
from pacelake.sinks.serving import ServingTable
from tests.awkward_tables import BASE_TIME
from tests.support import collect_sorted_rows, create_df


def create_weather_payloads_df(spark, payload_type, *bodies):
    return create_df(
        spark,
        [
            (payload_id, BASE_TIME, "current", payload_type, body)
            for payload_id, body in enumerate(bodies)
        ],
        WEATHER_PAYLOADS,
    )


def test_json_like_string_elements_are_excluded_from_records_and_readings(
    spark, awkward
):
    elements = r'"{oops", "{\"dt\": 5}", "{\"dt\": 6}", " \n{\"dt\": 7}", {"dt": 8, "note": "{kept \"{"}'
    forecast_df = create_weather_payloads_df(
        spark, "forecast", f'{{"list": [{elements}]}}'
    )
    records_df = payloads.to_records(
        payloads.resolve_payloads(forecast_df, awkward["circuits"])
    )
    [(period_no, record)] = collect_sorted_rows(records_df, "period_no", "record")
    assert (period_no, json.loads(record)["note"]) == (5, '{kept "{')
    assert collect_sorted_rows(
        payloads.to_readings(forecast_df, awkward["circuits"]), "item_no"
    ) == [(5,)]


def test_keeps_in_range_timestamps_and_quarantines_out_of_range_ones(
    spark, awkward, tmp_path
):
    in_range = [-9_223_372_036_854, 1_714_900_000_000, 9_223_372_036_854]
    out_of_range = [9_223_372_036_855]
    bodies = [
        {"dt": dt, "main": {"temp": 290}, "weather": [{"main": "Rain"}]}
        for dt in in_range + out_of_range
    ]
    current_df = create_weather_payloads_df(spark, "current", *map(json.dumps, bodies))
    target = ServingTable.in_folder(f"{tmp_path}/readings")
    payloads.load_readings(current_df, awkward["circuits"], target, f"{tmp_path}/bad")
    assert collect_sorted_rows(
        target.read(spark, payloads.READINGS_SCHEMA).select(F.unix_seconds("valid_at"))
    ) == [(dt,) for dt in in_range]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bad"), "dt", "reason"
    ) == [(*out_of_range, "impossible_time")]

    forecast_df = create_weather_payloads_df(
        spark, "forecast", json.dumps({"list": bodies})
    )
    readings_df = payloads.to_readings(
        current_df.union(forecast_df), awkward["circuits"]
    )
    for report_df in (
        reports.summarise_daily_weather(readings_df),
        reports.compute_accuracy_by_lead_time(readings_df),
    ):
        assert report_df.count() >= 2
    assert reports.compute_pace_by_conditions(awkward, readings_df).count() > 0


def test_message_order_is_preserved_for_large_period_numbers_and_payload_ids(spark):
    sort_keys = [(1, 1), (1, 1_500), (2, 0), (2**62, 3)]
    records = [
        {"payload_id": payload_id, "period_no": period_no, "record": str(index)}
        for index, (payload_id, period_no) in enumerate(sort_keys)
    ]
    messages_df = payloads.to_weather_messages(
        create_df(spark, records, payloads.RECORDS_SCHEMA)
    )
    assert collect_sorted_rows(messages_df, "msg_offset", "msg_value") == [
        (1, "0"),
        (2, "1"),
        (3, "2"),
        (4, "3"),
    ]
