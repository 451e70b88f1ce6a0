-- uses: reads_validated, meter_versions
-- One alert per meter and half-hour with a valid whole-meter line whose mean power
-- (value_wh * 2 / 1000 kW) is above the subscribed power of the version in force;
-- the alerting line is the first to arrive (ties to the smaller read_id).
WITH t AS (SELECT *, CAST(timezone('Europe/Paris', ts) AS DATE) AS day
           FROM reads_validated WHERE reason IS NULL AND channel = 'T'),
c AS (SELECT t.meter_ref, t.ts, t.read_id, t.received_at, t.value_wh * 2 / 1000 AS avg_kw,
             v.subscribed_kva, v.valid_from
      FROM t JOIN meter_versions v
        ON trim(v.meter_ref, ' ') = t.meter_ref AND v.valid_from <= t.day
       AND (v.valid_to IS NULL OR t.day <= v.valid_to)),
cv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meter_ref, ts, read_id, received_at
                                                    ORDER BY valid_from DESC) AS rn FROM c)
       WHERE rn = 1),
f AS (SELECT *, row_number() OVER (PARTITION BY meter_ref, ts ORDER BY received_at ASC, read_id ASC) AS r2
      FROM cv WHERE avg_kw > subscribed_kva)
SELECT meter_ref, ts, read_id, avg_kw, subscribed_kva, received_at FROM f WHERE r2 = 1
