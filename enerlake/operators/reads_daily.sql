-- uses: reads_clean
-- Readings and exact energy per meter and Europe/Paris calendar day.
SELECT meter_ref, CAST(timezone('Europe/Paris', ts) AS DATE) AS day, count(*) AS n,
       CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS total_wh
FROM reads_clean GROUP BY 1, 2
