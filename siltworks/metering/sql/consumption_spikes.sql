-- uses: prorated_days
SELECT own.meter_serial, own.day, own.consumption, count(*) AS baseline_days,
    avg(earlier.consumption) AS baseline
FROM prorated_days own
JOIN prorated_days earlier
    ON own.meter_serial = earlier.meter_serial AND own.day - earlier.day BETWEEN 1 AND 7
WHERE own.is_complete AND earlier.is_complete
GROUP BY own.meter_serial, own.day, own.consumption
HAVING count(*) >= 4 AND sum(earlier.consumption) > 0
    AND own.consumption::HUGEINT * count(*) > 3 * sum(earlier.consumption)
