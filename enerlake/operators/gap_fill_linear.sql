-- uses: reads_clean
-- A 30-minute grid per meter from its first to its last whole-meter reading,
-- missing slots interpolated between the nearest readings around them.
WITH t AS (SELECT meter_ref, epoch_us(ts) AS us, value_wh AS v FROM reads_clean WHERE channel = 'T'),
s AS (SELECT meter_ref, min(us) AS t0, max(us) AS t1 FROM t GROUP BY 1),
g AS (SELECT meter_ref, unnest(generate_series(t0, t1, 1800000000)) AS us FROM s)
SELECT g.meter_ref, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(g.us) AS ts,
       CASE WHEN p.us = g.us THEN p.v ELSE p.v + (n.v - p.v) * (g.us - p.us) / (n.us - p.us) END AS value_wh,
       p.us <> g.us AS filled
FROM g ASOF JOIN t p ON g.meter_ref = p.meter_ref AND g.us >= p.us
       ASOF JOIN t n ON g.meter_ref = n.meter_ref AND g.us <= n.us
