-- uses: reads_daily, meter_versions, degree_days
-- Daily energy with the station of the version in force and that station's weather.
WITH v AS (SELECT d.meter_ref, d.day, d.total_wh, m.station_id,
                  row_number() OVER (PARTITION BY d.meter_ref, d.day ORDER BY m.valid_from DESC) AS rn
           FROM reads_daily d JOIN meter_versions m
             ON trim(m.meter_ref, ' ') = d.meter_ref AND m.valid_from <= d.day
            AND (m.valid_to IS NULL OR d.day <= m.valid_to))
SELECT v.meter_ref, v.day, v.total_wh, v.station_id, g.tmean_c, g.hdd
FROM v LEFT JOIN degree_days g ON g.station_id = v.station_id AND g.day = v.day
WHERE v.rn = 1
