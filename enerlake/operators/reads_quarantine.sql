-- uses: reads_validated
-- Each invalid delivered line once, with the first failing check.
SELECT DISTINCT ON (read_id) read_id, reason, file_name, received_at
FROM reads_validated WHERE reason IS NOT NULL
