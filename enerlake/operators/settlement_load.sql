-- uses: reads_clean, register_periods_spread, meter_versions
-- Load of all meters per class and half-hour, measured or else estimated from what the registers leave.
WITH m AS (SELECT meter_ref, to_timestamp(floor(epoch(ts) / 1800) * 1800) AS ts, sum(value_wh) AS read_wh FROM reads_clean GROUP BY ALL),
p AS (SELECT s.meter_ref, read_date, any_value(consumption_wh) - coalesce(sum(read_wh), 0) AS rest,
             sum(est_wh) FILTER (read_wh IS NULL) AS est_sum, count(*) FILTER (read_wh IS NULL) AS n_open
      FROM register_periods_spread s LEFT JOIN m ON m.meter_ref = s.meter_ref AND m.ts = s.ts GROUP BY ALL),
e AS (SELECT s.meter_ref, s.ts, CASE WHEN rest < 0.5 THEN 0 WHEN est_sum > 0 THEN rest * est_wh / est_sum ELSE rest / n_open END AS wh
      FROM register_periods_spread s JOIN p ON p.meter_ref = s.meter_ref AND p.read_date = s.read_date
      WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.meter_ref = s.meter_ref AND m.ts = s.ts)),
h AS (SELECT meter_ref, ts, read_wh AS wh, true AS measured FROM m UNION ALL SELECT meter_ref, ts, wh, false FROM e),
d AS (SELECT DISTINCT meter_ref, CAST(timezone('Europe/Paris', ts) AS DATE) AS day FROM h),
c AS (SELECT d.meter_ref, day, arg_max(profile, valid_from) AS profile, arg_max(power_band, valid_from) AS power_band
      FROM d JOIN meter_versions v ON trim(v.meter_ref, ' ') = d.meter_ref AND v.valid_from <= day AND (v.valid_to IS NULL OR day <= v.valid_to)
      GROUP BY ALL)
SELECT profile, power_band, ts, coalesce(sum(wh) FILTER (measured), 0)::DOUBLE AS measured_wh, coalesce(sum(wh) FILTER (NOT measured), 0)::DOUBLE AS estimated_wh,
       count(*) FILTER (measured) AS n_measured, count(*) FILTER (NOT measured) AS n_estimated
FROM h LEFT JOIN c ON c.meter_ref = h.meter_ref AND c.day = CAST(timezone('Europe/Paris', ts) AS DATE)
GROUP BY ALL
