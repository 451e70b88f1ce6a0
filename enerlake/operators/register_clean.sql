-- Latest register read with an index per meter (trimmed) and day; ties to the larger index.
SELECT meter_ref, read_date, index_wh, reason, received_at
FROM (SELECT trim(meter_ref, ' ') AS meter_ref, read_date, index_wh, reason, received_at,
             row_number() OVER (PARTITION BY trim(meter_ref, ' '), read_date
                                ORDER BY received_at DESC, index_wh DESC, reason DESC) AS rn
      FROM register_reads WHERE index_wh IS NOT NULL)
WHERE rn = 1
