SELECT list_no, (lead_micros // 86400000000)::INTEGER AS lead_days, count(*) AS pairs,
    avg(abs(temp_k - observed_temp_k)) AS temp_mae,
    count(*) FILTER (pop >= 0.5 AND is_wet) AS hits,
    count(*) FILTER (coalesce(pop, 0) < 0.5 AND is_wet) AS misses,
    count(*) FILTER (pop >= 0.5 AND NOT is_wet) AS false_alarms
FROM {{verified_forecasts}}
GROUP BY 1, 2
