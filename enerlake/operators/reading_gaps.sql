-- uses: reads_clean
-- Consecutive readings of a meter channel strictly more than 24 hours apart.
SELECT meter_ref, channel, gap_start, gap_end
FROM (SELECT meter_ref, channel, ts AS gap_end,
             lag(ts) OVER (PARTITION BY meter_ref, channel ORDER BY ts) AS gap_start
      FROM reads_clean)
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
