-- uses: reads_validated
-- Daily count and exact energy per meter over admitted lines: valid lines received at
-- most 72 hours after the end of the Europe/Paris day of their instant; per meter,
-- channel and instant the latest admitted line wins (ties to the larger read_id).
WITH a AS (SELECT *, CAST(timezone('Europe/Paris', ts) AS DATE) AS day FROM reads_validated WHERE reason IS NULL),
adm AS (SELECT * FROM a
        WHERE received_at <= timezone('Europe/Paris', CAST(day + 1 AS TIMESTAMP)) + to_microseconds(259200000000)),
w AS (SELECT *, row_number() OVER (PARTITION BY meter_ref, channel, ts ORDER BY received_at DESC, read_id DESC) AS rn
      FROM adm)
SELECT meter_ref, day, count(*) AS n, CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS total_wh
FROM w WHERE rn = 1 GROUP BY 1, 2
