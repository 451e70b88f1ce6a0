-- uses: weather_clean
-- Heating and cooling degree days against an 18 degree C base.
SELECT station_id, day, tmean_c,
       CASE WHEN tmean_c IS NOT NULL THEN greatest(CAST(0 AS DOUBLE), CAST(18 AS DOUBLE) - tmean_c) END AS hdd,
       CASE WHEN tmean_c IS NOT NULL THEN greatest(CAST(0 AS DOUBLE), tmean_c - CAST(18 AS DOUBLE)) END AS cdd
FROM weather_clean
