-- uses: reads_clean, meter_versions, profile_curves_load
-- Half the sum over the 48 local half-hour slots of |meter share - class share|,
-- where a share is the slot's mean reading over the sum of the 48 slot means. The
-- class is the profile and power band of the meter's latest contract version; its
-- shape comes from the published mean curve of that profile and band (all areas and
-- days pooled), or from all published bands of the profile ('*') when the band is
-- not published.
WITH t AS (SELECT meter_ref, value_wh,
                  CAST(hour(timezone('Europe/Paris', ts)) * 2 + CASE WHEN minute(timezone('Europe/Paris', ts)) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS slot
           FROM reads_clean WHERE channel = 'T'),
mm AS (SELECT meter_ref, slot, CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS mean FROM t GROUP BY 1, 2),
ms AS (SELECT meter_ref, slot, CASE WHEN sum(mean) OVER (PARTITION BY meter_ref) > 0 THEN mean / sum(mean) OVER (PARTITION BY meter_ref) END AS share FROM mm),
c AS (SELECT profile, power_band, mean_wh,
             CAST(hour(timezone('Europe/Paris', ts)) * 2 + CASE WHEN minute(timezone('Europe/Paris', ts)) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS slot
      FROM profile_curves_load WHERE mean_wh IS NOT NULL),
c2 AS (SELECT * FROM c UNION ALL SELECT profile, '*' AS power_band, mean_wh, slot FROM c),
cm AS (SELECT profile, power_band, slot, CAST(sum(CAST(mean_wh AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS mean FROM c2 GROUP BY 1, 2, 3),
cs AS (SELECT profile, power_band, slot,
              CASE WHEN sum(mean) OVER (PARTITION BY profile, power_band) > 0 THEN mean / sum(mean) OVER (PARTITION BY profile, power_band) END AS share
       FROM cm),
cls0 AS (SELECT trim(meter_ref, ' ') AS meter_ref, arg_max(profile, valid_from) AS profile, arg_max(power_band, valid_from) AS power_band
         FROM meter_versions GROUP BY 1),
cls AS (SELECT cls0.*, CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.profile = cls0.profile AND c.power_band = cls0.power_band)
                            THEN cls0.power_band ELSE '*' END AS curve_band
        FROM cls0),
e AS (SELECT cls.meter_ref, cs.slot, cs.share FROM cls JOIN cs ON cs.profile = cls.profile AND cs.power_band = cls.curve_band),
j AS (SELECT coalesce(ms.meter_ref, e.meter_ref) AS meter_ref, coalesce(ms.slot, e.slot) AS slot,
             coalesce(ms.share, 0) AS m, coalesce(e.share, 0) AS c, e.share AS class_share
      FROM ms FULL OUTER JOIN e ON ms.meter_ref = e.meter_ref AND ms.slot = e.slot),
n AS (SELECT meter_ref, count(*) AS n_readings FROM t GROUP BY 1)
SELECT j.meter_ref, cls.profile, cls.power_band, cls.curve_band, n.n_readings, sum(abs(m - c)) / 2 AS deviation,
       CAST(min(j.slot) FILTER (WHERE m = mx_m) AS INTEGER) AS meter_peak_slot,
       CAST(min(j.slot) FILTER (WHERE c = mx_c) AS INTEGER) AS class_peak_slot
FROM (SELECT *, max(m) OVER (PARTITION BY meter_ref) AS mx_m, max(c) OVER (PARTITION BY meter_ref) AS mx_c FROM j) j
JOIN n ON n.meter_ref = j.meter_ref JOIN cls ON cls.meter_ref = j.meter_ref
GROUP BY j.meter_ref, cls.profile, cls.power_band, cls.curve_band, n.n_readings
HAVING count(class_share) > 0
