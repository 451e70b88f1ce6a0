-- uses: reads_clean
-- Expected and present half-hour readings per meter and local day of its span.
-- In 2024 the local day has 46 slots on 31 March, 50 on 27 October, else 48.
WITH p AS (SELECT meter_ref, CAST(timezone('Europe/Paris', ts) AS DATE) AS day, count(*) AS present
           FROM reads_clean WHERE channel = 'T' GROUP BY 1, 2),
s AS (SELECT meter_ref, min(day) AS d0, max(day) AS d1 FROM p GROUP BY 1),
d AS (SELECT meter_ref, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT meter_ref, day, expected, present, present / expected AS ratio
FROM (SELECT d.meter_ref, d.day,
             CAST(CASE WHEN d.day = DATE '2024-03-31' THEN 46 WHEN d.day = DATE '2024-10-27' THEN 50 ELSE 48 END AS INTEGER) AS expected,
             CAST(coalesce(p.present, 0) AS BIGINT) AS present
      FROM d LEFT JOIN p ON p.meter_ref = d.meter_ref AND p.day = d.day)
