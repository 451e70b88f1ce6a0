-- uses: reads_validated
-- The current valid reading per meter, channel and instant.
SELECT meter_ref, channel, ts, value_wh, status, read_id, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY meter_ref, channel, ts
                                   ORDER BY received_at DESC, read_id DESC) AS rn
      FROM reads_validated WHERE reason IS NULL)
WHERE rn = 1
