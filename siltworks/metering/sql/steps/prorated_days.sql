-- uses: counter_steps
-- `since` and `until` bound a day's part of a step, in microseconds from the step's start.
SELECT meter_serial, midnight::DATE AS day,
    sum(used * until // span - used * since // span)::BIGINT AS consumption,
    sum(until - since) = 86400000000 AS is_complete,
    max(span) > 86400000000 AS is_estimated,
    false AS after_clock_reset
FROM (
    SELECT *, greatest(epoch_us(midnight) - began, 0) AS since,
        least(epoch_us(midnight) + 86400000000 - began, span) AS until
    FROM (
        SELECT meter_serial, greatest(index_change, 0)::HUGEINT AS used,
            epoch_us(previous_at) AS began, epoch_us(timestamp_utc) - epoch_us(previous_at) AS span,
            unnest(range(previous_at::DATE::TIMESTAMP, timestamp_utc, INTERVAL 1 DAY)) AS midnight
        FROM counter_steps
        WHERE previous_at::DATE <> DATE '2000-01-01'
    )
)
GROUP BY ALL
UNION ALL
SELECT meter_serial, NULL, sum(greatest(index_change, 0))::BIGINT, false,
    bool_or(timestamp_utc > previous_at + INTERVAL 1 DAY), true
FROM counter_steps
WHERE previous_at::DATE = DATE '2000-01-01'
GROUP BY meter_serial
