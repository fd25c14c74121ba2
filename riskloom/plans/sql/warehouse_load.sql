SELECT table_name, count(*) AS rows_read, count(*) - count(DISTINCT identity) AS rows_repeated,
    count(DISTINCT identity) FILTER (NOT fits) AS rows_rejected,
    count(DISTINCT identity) FILTER (fits) AS rows_loaded,
    count(DISTINCT entity) FILTER (fits) AS keys_loaded
FROM {{event_rows}}
GROUP BY table_name
