-- uses: reads_clean, meter_versions
-- Every station and half-hour counted, then consecutive half-hours that are out put together.
WITH m AS (SELECT trim(meter_ref, ' ') AS meter_ref, arg_max(station_id, valid_from) AS station_id FROM meter_versions GROUP BY 1),
r AS (SELECT DISTINCT meter_ref, station_id, time_bucket(INTERVAL 30 MINUTE, ts) AS s FROM reads_clean JOIN m USING (meter_ref) WHERE channel = 'T'),
a AS (SELECT meter_ref, station_id, unnest(generate_series(min(s), max(s), INTERVAL 30 MINUTE)) AS s FROM r GROUP BY 1, 2),
g AS (SELECT a.*, r.s IS NULL AS silent FROM a LEFT JOIN r ON r.meter_ref = a.meter_ref AND r.s = a.s),
c AS (SELECT station_id, s, count(*) FILTER (WHERE silent) AS n FROM g GROUP BY 1, 2 HAVING n >= 2 AND 5 * n >= count(*)),
i AS (SELECT *, s - row_number() OVER (PARTITION BY station_id ORDER BY s) * INTERVAL 30 MINUTE AS island FROM c)
SELECT i.station_id, min(i.s) AS outage_start, max(i.s) + INTERVAL 30 MINUTE AS outage_end, count(DISTINCT g.meter_ref) AS n_meters, max(n) AS peak_silent
FROM i JOIN g ON g.station_id = i.station_id AND g.s = i.s AND g.silent GROUP BY i.station_id, island
