-- uses: reads_clean
-- Whole-meter readings ranked by value (highest first, earliest first on ties).
SELECT meter_ref, row_number() OVER w AS rank, ts, value_wh,
       row_number() OVER w / count(*) OVER (PARTITION BY meter_ref) AS exceed_share
FROM reads_clean WHERE channel = 'T'
WINDOW w AS (PARTITION BY meter_ref ORDER BY value_wh DESC, ts ASC)
