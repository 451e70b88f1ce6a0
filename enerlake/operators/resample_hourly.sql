-- uses: reads_clean
-- Readings and exact energy per meter channel and clock hour.
SELECT meter_ref, channel, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS n, CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS total_wh
FROM reads_clean GROUP BY 1, 2, 3
