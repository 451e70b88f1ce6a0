-- uses: reads_daily, daily_completeness
-- Robust z-score of each complete meter day against the meter's median day.
WITH x AS (SELECT d.meter_ref, d.day, d.total_wh FROM reads_daily d
           JOIN daily_completeness c ON c.meter_ref = d.meter_ref AND c.day = d.day AND c.present = c.expected),
m AS (SELECT *, median(total_wh) OVER (PARTITION BY meter_ref) AS median_wh FROM x),
a AS (SELECT *, median(abs(total_wh - median_wh)) OVER (PARTITION BY meter_ref) AS mad FROM m),
z AS (SELECT *, CASE WHEN mad <> 0 THEN (total_wh - median_wh) / (CAST(1.4826 AS DOUBLE) * mad) END AS robust_z FROM a)
SELECT meter_ref, day, total_wh, median_wh, robust_z, coalesce(abs(robust_z) > 3.5, false) AS anomaly FROM z
