SELECT msg_offset, body IS NOT NULL AS well_formed,
    body ->> 'id' AS id, body ->> 'race' AS race, body ->> 'date' AS race_date, body ->> 'circuit' AS circuit,
    {{json_double: body -> 'latitude'}} AS latitude,
    {{json_double: body -> 'longitude'}} AS longitude,
    {{json_double: body -> 'altitude'}} AS altitude,
    body ->> 'driver' AS driver,
    {{json_int: body -> 'carNumber'}} AS car_number,
    body ->> 'constructor' AS constructor,
    {{json_int: body -> 'lapNumber'}} AS lap_number,
    {{json_int: body -> 'lapPosition'}} AS lap_position,
    {{json_int: body -> 'pitStop'}} AS pit_stop,
    {{json_int: body -> 'pitCount'}} AS pit_count,
    {{json_double: body -> 'pitTime_ms'}} AS pit_time_ms,
    {{json_int: body -> 'lapTime_ms'}} AS lap_time_ms,
    body ->> 'timestamp' AS emitted_at
FROM (SELECT msg_offset, {{json_body: msg_value}} AS body FROM lap_messages)
