-- uses: reads_validated
-- Lines, distinct lines, invalid lines, late valid lines and largest delay per delivered file.
WITH l AS (SELECT file_name, read_id, count(*) AS copies, any_value(reason) AS reason,
                  max(epoch_us(received_at) - epoch_us(ts)) AS delay_us
           FROM reads_validated GROUP BY 1, 2)
SELECT file_name, CAST(sum(copies) AS BIGINT) AS n_lines, count(*) AS n_distinct,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       count(*) FILTER (WHERE reason IS NULL AND delay_us > 172800000000) AS n_late,
       max(delay_us / CAST(3600000000 AS DOUBLE)) FILTER (WHERE reason IS NULL) AS max_delay_h
FROM l GROUP BY 1
