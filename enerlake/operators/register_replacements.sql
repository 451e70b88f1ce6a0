-- uses: register_clean
-- Meter replacements with the index carried over from the old registers.
WITH r AS (SELECT DISTINCT trim(meter_ref, ' ') AS meter_ref, read_date AS replaced_on
           FROM register_reads WHERE reason = 'replacement'),
s AS (SELECT *, coalesce(lag(replaced_on) OVER w, DATE '0001-01-01') AS since,
             coalesce(lead(replaced_on) OVER w, DATE '9999-12-31') AS until
      FROM r WINDOW w AS (PARTITION BY meter_ref ORDER BY replaced_on)),
o AS (SELECT s.meter_ref, replaced_on, max(index_wh) AS old_index_wh, arg_max(read_date, (index_wh, read_date)) AS old_date
      FROM s JOIN register_clean c ON c.meter_ref = s.meter_ref AND read_date >= since AND read_date < replaced_on GROUP BY 1, 2),
n AS (SELECT s.meter_ref, replaced_on, min(read_date) AS new_date, arg_min(index_wh, read_date) AS new_index_wh
      FROM s JOIN register_clean c ON c.meter_ref = s.meter_ref AND read_date >= replaced_on AND read_date < until GROUP BY 1, 2)
SELECT meter_ref, replaced_on, old_date, old_index_wh, new_date, new_index_wh,
       CAST(sum(coalesce(old_index_wh, 0)) OVER (PARTITION BY meter_ref ORDER BY replaced_on) AS BIGINT) AS carried_wh
FROM r LEFT JOIN o USING (meter_ref, replaced_on) LEFT JOIN n USING (meter_ref, replaced_on)
