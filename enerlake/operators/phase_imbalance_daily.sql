-- uses: reads_clean
-- Daily energy per phase and (max - min) / mean, on days with all three phases.
WITH d AS (
  SELECT meter_ref, CAST(timezone('Europe/Paris', ts) AS DATE) AS day,
         CAST(sum(CAST(value_wh AS DECIMAL(24,6))) FILTER (WHERE channel = 'L1') AS DOUBLE) AS l1_wh,
         CAST(sum(CAST(value_wh AS DECIMAL(24,6))) FILTER (WHERE channel = 'L2') AS DOUBLE) AS l2_wh,
         CAST(sum(CAST(value_wh AS DECIMAL(24,6))) FILTER (WHERE channel = 'L3') AS DOUBLE) AS l3_wh,
         count(*) FILTER (WHERE channel = 'L1') AS n1,
         count(*) FILTER (WHERE channel = 'L2') AS n2,
         count(*) FILTER (WHERE channel = 'L3') AS n3
  FROM reads_clean WHERE channel IN ('L1', 'L2', 'L3') GROUP BY 1, 2)
SELECT meter_ref, day, l1_wh, l2_wh, l3_wh,
       CASE WHEN (l1_wh + l2_wh + l3_wh) / 3.0 <> 0
            THEN (greatest(l1_wh, l2_wh, l3_wh) - least(l1_wh, l2_wh, l3_wh)) / ((l1_wh + l2_wh + l3_wh) / CAST(3 AS DOUBLE)) END AS imbalance
FROM d WHERE n1 > 0 AND n2 > 0 AND n3 > 0
