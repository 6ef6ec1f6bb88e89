WITH filled AS (
    UNPIVOT (
        SELECT data_split, count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_id, data_split, race_id)))
        FROM {{training_rows}} GROUP BY data_split)
    ON COLUMNS(* EXCLUDE (data_split, row_count)) INTO NAME column_name VALUE present)
SELECT data_split, coalesce(column_name, 'TOTAL') AS column_name, sum(row_count - present)::BIGINT AS missing, row_count
FROM filled
GROUP BY data_split, row_count, ROLLUP (filled.column_name)
