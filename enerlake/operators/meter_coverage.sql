-- uses: reads_clean, meter_versions
-- Every meter in readings or versions: registration, reading count and span, days with data.
WITH r AS (SELECT meter_ref, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
                  count(DISTINCT CAST(timezone('Europe/Paris', ts) AS DATE)) AS n_days
           FROM reads_clean GROUP BY 1),
v AS (SELECT DISTINCT trim(meter_ref, ' ') AS meter_ref FROM meter_versions)
SELECT coalesce(r.meter_ref, v.meter_ref) AS meter_ref, v.meter_ref IS NOT NULL AS in_register,
       coalesce(r.n_readings, 0) AS n_readings, r.first_ts, r.last_ts, coalesce(r.n_days, 0) AS n_days
FROM r FULL OUTER JOIN v ON r.meter_ref = v.meter_ref
