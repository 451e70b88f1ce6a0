-- uses: reads_validated, meter_versions
-- Price period and price of every instant at which a meter has a valid reading and a contract.
WITH r AS (SELECT DISTINCT meter_ref, ts, CAST(timezone('Europe/Paris', ts) AS DATE) AS day,
                  hour(timezone('Europe/Paris', ts)) * 60 + minute(timezone('Europe/Paris', ts)) AS t
           FROM reads_validated WHERE reason IS NULL),
v AS (SELECT r.*, v.tariff, v.offpeak_code
      FROM r JOIN meter_versions v ON trim(v.meter_ref, ' ') = r.meter_ref AND v.valid_from <= r.day
                                  AND (v.valid_to IS NULL OR r.day <= v.valid_to)
      QUALIFY row_number() OVER (PARTITION BY r.meter_ref, r.ts ORDER BY v.valid_from DESC) = 1),
h AS (SELECT offpeak_code,
             CAST(substr(start_hhmm, 1, 2) AS INTEGER) * 60 + CAST(substr(start_hhmm, 4, 2) AS INTEGER) AS s,
             CAST(substr(end_hhmm, 1, 2) AS INTEGER) * 60 + CAST(substr(end_hhmm, 4, 2) AS INTEGER) AS e
      FROM tariff_hours),
p AS (SELECT v.*, CASE WHEN tariff <> 'HPHC' THEN 'base'
                       WHEN EXISTS (SELECT 1 FROM h WHERE h.offpeak_code = v.offpeak_code
                                    AND ((h.s <= h.e AND h.s <= v.t AND v.t < h.e) OR (h.s > h.e AND (v.t >= h.s OR v.t < h.e))))
                       THEN 'offpeak' ELSE 'peak' END AS period
      FROM v),
d AS (SELECT tariff, period, day, arg_max(eur_per_kwh, valid_from) AS eur_per_kwh
      FROM (SELECT DISTINCT day FROM r) JOIN tariff_prices ON valid_from <= day AND (valid_to IS NULL OR day <= valid_to) GROUP BY ALL)
SELECT p.*, d.eur_per_kwh FROM p LEFT JOIN d USING (tariff, period, day)
