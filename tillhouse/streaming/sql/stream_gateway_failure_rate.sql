-- Events and failures per gateway in sliding 24-hour periods, without records that landed over 72 hours late.
SELECT period_start, payment_gateway, count(*) AS event_count, count(*) FILTER (is_failed_payment) AS failed_count,
    failed_count / event_count AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM payment_records
    WHERE landed_at <= created_at + INTERVAL 72 HOURS
)
GROUP BY 1, 2
