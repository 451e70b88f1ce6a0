-- uses: meter_weather_daily, daily_completeness
-- Least-squares line of daily energy on heating degree days over complete days.
WITH x AS (SELECT w.* FROM meter_weather_daily w
           JOIN daily_completeness c ON c.meter_ref = w.meter_ref AND c.day = w.day AND c.present = c.expected
           WHERE w.hdd IS NOT NULL)
SELECT meter_ref, count(*) AS n_days, regr_slope(total_wh, hdd) AS slope_wh_per_hdd,
       regr_intercept(total_wh, hdd) AS intercept_wh,
       CASE WHEN min(total_wh) < max(total_wh) THEN power(corr(total_wh, hdd), 2) END AS r2
FROM x GROUP BY 1
HAVING count(*) >= 10 AND min(hdd) < max(hdd)
