-- uses: reads_clean
-- Median and minimum whole-meter reading at local hours 1 to 4, per meter and month.
SELECT meter_ref, CAST(date_trunc('month', timezone('Europe/Paris', ts)) AS DATE) AS month,
       count(*) AS n_night, median(value_wh) AS base_wh, min(value_wh) AS min_wh
FROM reads_clean
WHERE channel = 'T' AND hour(timezone('Europe/Paris', ts)) IN (1, 2, 3, 4)
GROUP BY 1, 2
