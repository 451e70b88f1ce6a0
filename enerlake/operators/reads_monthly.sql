-- uses: reads_clean
-- Readings, exact energy and days with data per meter and local month.
SELECT meter_ref, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n,
       CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS total_wh,
       count(DISTINCT day) AS days_with_data
FROM (SELECT *, CAST(timezone('Europe/Paris', ts) AS DATE) AS day FROM reads_clean)
GROUP BY 1, 2
