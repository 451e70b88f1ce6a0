-- uses: reads_with_contract
-- Half-hour readings per profile, power band and instant: count, energy and mean.
SELECT profile, power_band, ts, count(*) AS n_meters,
       CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS total_wh,
       CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS mean_wh
FROM reads_with_contract WHERE channel = 'T' GROUP BY 1, 2, 3
