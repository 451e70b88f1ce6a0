-- uses: register_clean
-- Consumption between consecutive register reads of a meter, flagged.
SELECT meter_ref, read_date, prev_date, CAST(read_date - prev_date AS INTEGER) AS days,
       CASE WHEN flag = 'ok' THEN index_wh - prev_index END AS consumption_wh, flag
FROM (SELECT *, CASE WHEN reason = 'replacement' THEN 'replacement'
                     WHEN index_wh < prev_index THEN 'negative' ELSE 'ok' END AS flag
      FROM (SELECT meter_ref, read_date, index_wh, reason,
                   lag(read_date) OVER w AS prev_date, lag(index_wh) OVER w AS prev_index
            FROM register_clean WINDOW w AS (PARTITION BY meter_ref ORDER BY read_date)))
WHERE prev_date IS NOT NULL
