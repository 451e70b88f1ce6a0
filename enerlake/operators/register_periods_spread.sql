-- uses: register_clean, register_replacements, meter_versions, profile_curves_load
-- Each period's register difference, shared out in proportion to a published curve.
WITH i AS (SELECT c.meter_ref, read_date,
                  index_wh + coalesce((SELECT arg_max(carried_wh, replaced_on) FROM register_replacements r
                                       WHERE r.meter_ref = c.meter_ref AND r.replaced_on <= c.read_date), 0) AS idx
           FROM register_clean c),
k AS (SELECT * FROM i WHERE NOT EXISTS (SELECT 1 FROM i e WHERE e.meter_ref = i.meter_ref AND e.read_date < i.read_date AND e.idx > i.idx)),
p AS (SELECT * FROM (SELECT meter_ref, read_date, lag(read_date) OVER w AS prev_date, idx - lag(idx) OVER w AS wh
                     FROM k WINDOW w AS (PARTITION BY meter_ref ORDER BY read_date)) WHERE prev_date IS NOT NULL),
v AS (SELECT p.*, v.profile, v.power_band
      FROM p LEFT JOIN meter_versions v ON trim(v.meter_ref, ' ') = p.meter_ref AND v.valid_from <= read_date
                                       AND (v.valid_to IS NULL OR read_date <= v.valid_to)
      QUALIFY row_number() OVER (PARTITION BY p.meter_ref, read_date ORDER BY v.valid_from DESC) = 1),
h AS (SELECT v.*, unnest(generate_series(timezone('Europe/Paris', CAST(prev_date + 1 AS TIMESTAMP)),
                                         timezone('Europe/Paris', CAST(read_date + 1 AS TIMESTAMP)) - INTERVAL 30 MINUTE, INTERVAL 30 MINUTE)) AS ts FROM v),
u AS (SELECT * FROM profile_curves_load WHERE total_wh IS NOT NULL AND n_points >= 1),
b AS (SELECT profile, power_band, ts, sum(total_wh) / sum(n_points) AS w FROM u GROUP BY ALL),
f AS (SELECT profile, CAST(timezone('Europe/Paris', ts) AS TIME) AS tod, sum(total_wh) / sum(n_points) AS w FROM u GROUP BY ALL),
x AS (SELECT h.*, b.w AS bw, f.w AS fw
      FROM h LEFT JOIN b ON b.profile = h.profile AND b.power_band = h.power_band AND b.ts = h.ts
             LEFT JOIN f ON f.profile = h.profile AND f.tod = CAST(timezone('Europe/Paris', h.ts) AS TIME)),
s AS (SELECT *, count(*) OVER w AS n, count(bw) OVER w AS nb, count(fw) OVER w AS nf, sum(bw) OVER w AS sb, sum(fw) OVER w AS sf
      FROM x WINDOW w AS (PARTITION BY meter_ref, read_date))
SELECT meter_ref, ts, CASE WHEN nb = n AND sb > 0 THEN wh * (bw / sb) WHEN nf = n AND sf > 0 THEN wh * (fw / sf) ELSE wh * (1.0 / n) END AS est_wh,
       CASE WHEN nb = n AND sb > 0 THEN 'band' WHEN nf = n AND sf > 0 THEN 'profile' ELSE 'flat' END AS basis, read_date, wh AS consumption_wh
FROM s
