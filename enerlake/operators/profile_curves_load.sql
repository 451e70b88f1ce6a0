-- Published curve rows typed, one per area, profile, band and slot; unreadable slot times dropped.
SELECT area_code, profile, power_band, ts, CAST(substr(horodate, 1, 10) AS DATE) AS local_day,
       n_points, total_wh, mean_wh, representativity
FROM (SELECT DISTINCT ON (area_code, profile, power_band, horodate) *,
             CASE WHEN regexp_full_match(horodate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
                  THEN try_strptime(horodate, '%Y-%m-%dT%H:%M:%S%z') END AS ts
      FROM profile_curves)
WHERE ts IS NOT NULL
