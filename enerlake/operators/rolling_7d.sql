-- uses: reads_daily
-- Mean daily energy over the seven calendar days ending on each day with data.
SELECT meter_ref, day, count(*) OVER w AS n_days,
       CAST(sum(CAST(total_wh AS DECIMAL(24,6))) OVER w AS DOUBLE) / count(*) OVER w AS avg_7d_wh
FROM reads_daily
WINDOW w AS (PARTITION BY meter_ref ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
