-- uses: reads_clean
-- Mean whole-meter reading per meter, day type and local half-hour slot.
SELECT meter_ref,
       CASE dayofweek(l) WHEN 0 THEN 'sunday' WHEN 6 THEN 'saturday' ELSE 'weekday' END AS day_type,
       CAST(hour(l) * 2 + CASE WHEN minute(l) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS slot,
       count(*) AS n, CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS mean_wh
FROM (SELECT *, timezone('Europe/Paris', ts) AS l FROM reads_clean WHERE channel = 'T')
GROUP BY 1, 2, 3
