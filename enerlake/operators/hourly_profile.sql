-- uses: reads_clean
-- Mean reading per meter and local hour of day, all days pooled.
SELECT meter_ref, CAST(hour(timezone('Europe/Paris', ts)) AS INTEGER) AS hour, count(*) AS n,
       CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS mean_wh
FROM reads_clean GROUP BY 1, 2
