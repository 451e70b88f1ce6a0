-- uses: reads_with_contract
-- Half-hours per meter and month, how many exceeded the subscribed power, and the peak.
WITH r AS (SELECT meter_ref, ts, value_wh * 2 / 1000 AS avg_kw, subscribed_kva,
                  CAST(date_trunc('month', timezone('Europe/Paris', ts)) AS DATE) AS month
           FROM reads_with_contract WHERE channel = 'T')
SELECT meter_ref, month, count(*) AS n_slots, count(*) FILTER (WHERE avg_kw > subscribed_kva) AS n_exceed,
       max(avg_kw) AS max_kw, min(ts) FILTER (WHERE avg_kw = mx) AS max_kw_ts
FROM (SELECT *, max(avg_kw) OVER (PARTITION BY meter_ref, month) AS mx FROM r)
GROUP BY 1, 2
