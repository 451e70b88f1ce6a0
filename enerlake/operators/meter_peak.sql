-- uses: reads_clean
-- Peak reading per meter channel, its first instant, and mean / peak.
WITH a AS (SELECT meter_ref, channel, max(value_wh) AS peak,
                  CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS mean
           FROM reads_clean GROUP BY 1, 2)
SELECT a.meter_ref, a.channel, min(r.ts) AS peak_ts, a.peak AS peak_value_wh,
       CASE WHEN a.peak <> 0 THEN a.mean / a.peak END AS mean_to_peak
FROM a JOIN reads_clean r ON r.meter_ref = a.meter_ref AND r.channel = a.channel AND r.value_wh = a.peak
GROUP BY a.meter_ref, a.channel, a.peak, a.mean
