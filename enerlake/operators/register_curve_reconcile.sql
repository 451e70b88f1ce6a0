-- uses: register_consumption, daily_completeness, reads_clean
-- One-day register consumption against the half-hour curve of complete days.
WITH c AS (SELECT meter_ref, CAST(timezone('Europe/Paris', ts) AS DATE) AS day,
                  CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS curve_wh
           FROM reads_clean WHERE channel = 'T' GROUP BY 1, 2)
SELECT r.meter_ref, r.read_date AS day, r.consumption_wh AS register_wh, c.curve_wh,
       r.consumption_wh - c.curve_wh AS diff_wh,
       abs(r.consumption_wh - c.curve_wh) > 100
         AND abs(r.consumption_wh - c.curve_wh) > CAST(0.02 AS DOUBLE) * abs(r.consumption_wh) AS mismatch
FROM register_consumption r
JOIN daily_completeness d ON d.meter_ref = r.meter_ref AND d.day = r.read_date AND d.present = d.expected
JOIN c ON c.meter_ref = r.meter_ref AND c.day = r.read_date
WHERE r.flag = 'ok' AND r.days = 1
