-- uses: profile_daily_energy
-- Monthly energy per curve, per area and profile, per area, and per month.
SELECT month, area_code, profile, power_band,
       CAST(3 - grouping(area_code) - grouping(profile) - grouping(power_band) AS INTEGER) AS level,
       CAST(sum(total_wh) AS BIGINT) AS total_wh
FROM (SELECT *, CAST(date_trunc('month', local_day) AS DATE) AS month FROM profile_daily_energy)
GROUP BY GROUPING SETS ((month, area_code, profile, power_band), (month, area_code, profile), (month, area_code), (month))
