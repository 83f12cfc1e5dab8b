SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, count(*) AS rows_in,
       count(*) FILTER (NOT is_valid) AS rejected, rejected / rows_in AS reject_rate, reject_rate > 0.25 AS alert
FROM {{_checked_rows}} GROUP BY window_start
