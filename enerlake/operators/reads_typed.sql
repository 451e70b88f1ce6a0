-- uses: reads_validated
-- Each valid delivered line once.
SELECT DISTINCT ON (read_id) read_id, meter_ref, channel, ts, value_wh, status, file_name, received_at
FROM reads_validated WHERE reason IS NULL
