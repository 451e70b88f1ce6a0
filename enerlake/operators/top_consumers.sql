-- uses: reads_clean, meter_versions
-- Ten registered meters with the most clean energy per profile of their latest version.
WITH t AS (SELECT meter_ref, CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS total_wh
           FROM reads_clean GROUP BY 1),
p AS (SELECT trim(meter_ref, ' ') AS meter_ref, arg_max(profile, valid_from) AS profile
      FROM meter_versions GROUP BY 1),
x AS (SELECT p.profile, t.meter_ref, t.total_wh,
             row_number() OVER (PARTITION BY p.profile ORDER BY t.total_wh DESC, t.meter_ref ASC) AS rank
      FROM t JOIN p ON p.meter_ref = t.meter_ref)
SELECT profile, CAST(rank AS INTEGER) AS rank, meter_ref, total_wh FROM x WHERE rank <= 10
