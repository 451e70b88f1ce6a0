-- Highest revision per station and day; sentinel and out-of-range temperatures nulled;
-- the mean falls back to the midpoint of min and max.
SELECT station_id, day, tmin_c, tmax_c, coalesce(tmean_c, (tmin_c + tmax_c) / CAST(2 AS DOUBLE)) AS tmean_c
FROM (SELECT station_id, day,
             CASE WHEN tmin_c <> -99.9 AND tmin_c BETWEEN -60 AND 60 THEN tmin_c END AS tmin_c,
             CASE WHEN tmax_c <> -99.9 AND tmax_c BETWEEN -60 AND 60 THEN tmax_c END AS tmax_c,
             CASE WHEN tmean_c <> -99.9 AND tmean_c BETWEEN -60 AND 60 THEN tmean_c END AS tmean_c
      FROM (SELECT *, row_number() OVER (PARTITION BY station_id, day ORDER BY revision DESC) AS rn
            FROM weather_daily)
      WHERE rn = 1)
