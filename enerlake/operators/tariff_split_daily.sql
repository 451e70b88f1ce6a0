-- uses: reads_with_contract
-- Off-peak and peak energy per meter and local day under the contract's schedule.
WITH r AS (SELECT *, CAST(timezone('Europe/Paris', ts) AS DATE) AS day,
                  hour(timezone('Europe/Paris', ts)) * 60 + minute(timezone('Europe/Paris', ts)) AS t
           FROM reads_with_contract),
h AS (SELECT offpeak_code,
             CAST(substr(start_hhmm, 1, 2) AS INTEGER) * 60 + CAST(substr(start_hhmm, 4, 2) AS INTEGER) AS s,
             CAST(substr(end_hhmm, 1, 2) AS INTEGER) * 60 + CAST(substr(end_hhmm, 4, 2) AS INTEGER) AS e
      FROM tariff_hours),
f AS (SELECT r.*, r.tariff = 'HPHC' AND EXISTS (
               SELECT 1 FROM h WHERE h.offpeak_code = r.offpeak_code
                 AND ((h.s <= h.e AND h.s <= r.t AND r.t < h.e) OR (h.s > h.e AND (r.t >= h.s OR r.t < h.e)))) AS off
      FROM r)
SELECT meter_ref, day, max(tariff) AS tariff,
       coalesce(CAST(sum(CAST(value_wh AS DECIMAL(24,6))) FILTER (WHERE off) AS DOUBLE), 0.0) AS offpeak_wh,
       coalesce(CAST(sum(CAST(value_wh AS DECIMAL(24,6))) FILTER (WHERE NOT off) AS DOUBLE), 0.0) AS peak_wh
FROM f GROUP BY 1, 2
