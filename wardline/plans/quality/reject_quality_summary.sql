WITH checked AS MATERIALIZED {{_checked_rows}},
members AS (
    SELECT unnest(['source', 'day', 'total']) AS dimension, reasons,
           unnest([source_file, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d'), 'all']) AS member
    FROM checked),
counts AS (
    SELECT dimension, member, count(*) AS rows_in, count(*) FILTER (reasons <> []) AS rejected,
           sum(len(reasons))::BIGINT AS violations
    FROM members GROUP BY ALL
    UNION ALL
    SELECT 'rule', reason, (SELECT count(*) FROM checked), count(*), count(*)
    FROM (SELECT unnest(reasons) AS reason FROM checked) GROUP BY reason)
SELECT *, rejected / rows_in AS reject_rate FROM counts
