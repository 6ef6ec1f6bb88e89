SELECT meeting_key, circuit_short_name AS circuit,
    if(origin = 'list', lat, circuit_latitude) AS latitude,
    if(origin = 'list', lon, circuit_longitude) AS longitude,
    if(origin = 'list', alt, circuit_altitude) AS altitude,
    origin, if(origin = 'list', list_no, NULL) AS list_no
FROM (
    SELECT *, CASE WHEN circuit_latitude + circuit_longitude + circuit_altitude IS NOT NULL THEN 'meeting'
                   WHEN list_no IS NOT NULL THEN 'list' ELSE 'none' END AS origin
    FROM {{listed_meetings}})
