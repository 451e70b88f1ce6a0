-- uses: reads_clean, reading_prices
-- Cost of each meter's energy under BASE and under HPHC with each schedule, on days with all three prices.
WITH d AS (SELECT day, tariff, period, arg_max(eur_per_kwh, valid_from) AS eur
           FROM (SELECT DISTINCT day FROM reading_prices) JOIN tariff_prices ON valid_from <= day AND (valid_to IS NULL OR day <= valid_to)
           GROUP BY ALL),
q AS (SELECT b.day, b.eur AS base, k.eur AS peak, o.eur AS offpeak
      FROM d b JOIN d k ON k.day = b.day AND k.tariff = 'HPHC' AND k.period = 'peak'
               JOIN d o ON o.day = b.day AND o.tariff = 'HPHC' AND o.period = 'offpeak'
      WHERE b.tariff = 'BASE' AND b.period = 'base'),
r AS (SELECT meter_ref, t, value_wh, eur_per_kwh, base, peak, offpeak
      FROM reads_clean JOIN reading_prices USING (meter_ref, ts) JOIN q USING (day)),
h AS (SELECT offpeak_code,
             CAST(substr(start_hhmm, 1, 2) AS INTEGER) * 60 + CAST(substr(start_hhmm, 4, 2) AS INTEGER) AS s,
             CAST(substr(end_hhmm, 1, 2) AS INTEGER) * 60 + CAST(substr(end_hhmm, 4, 2) AS INTEGER) AS e
      FROM tariff_hours),
c AS (SELECT DISTINCT 'HPHC' AS tariff, offpeak_code FROM tariff_hours UNION ALL SELECT 'BASE', NULL),
x AS (SELECT r.*, c.*, CASE WHEN tariff = 'BASE' THEN base
                            WHEN EXISTS (SELECT 1 FROM h WHERE h.offpeak_code = c.offpeak_code
                                         AND ((h.s <= h.e AND h.s <= r.t AND r.t < h.e) OR (h.s > h.e AND (r.t >= h.s OR r.t < h.e))))
                            THEN offpeak ELSE peak END AS rate
      FROM r CROSS JOIN c)
SELECT meter_ref, tariff, offpeak_code, CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS energy_wh,
       CAST(sum(CAST(value_wh / 1000 * rate AS DECIMAL(38,12))) AS DOUBLE) AS cost_eur,
       CASE WHEN count(eur_per_kwh) = count(*) THEN CAST(sum(CAST(value_wh / 1000 * eur_per_kwh AS DECIMAL(38,12))) AS DOUBLE) END AS actual_eur
FROM x GROUP BY 1, 2, 3
