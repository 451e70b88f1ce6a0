-- uses: profile_daily_energy
-- Day of highest energy per curve and month (earliest on ties) and days considered.
SELECT area_code, profile, power_band, month, min(local_day) FILTER (WHERE total_wh = mx) AS peak_day,
       max(total_wh) AS peak_total_wh, count(*) AS n_days
FROM (SELECT *, CAST(date_trunc('month', local_day) AS DATE) AS month,
             max(total_wh) OVER (PARTITION BY area_code, profile, power_band, date_trunc('month', local_day)) AS mx
      FROM profile_daily_energy WHERE total_wh IS NOT NULL)
GROUP BY 1, 2, 3, 4
