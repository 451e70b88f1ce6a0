-- uses: profile_curves_load
-- Curve rows failing a check, with the first failing reason.
SELECT area_code, profile, power_band, ts, reason
FROM (SELECT *, CASE WHEN total_wh IS NULL OR mean_wh IS NULL THEN 'missing_total'
                     WHEN n_points < 1 THEN 'bad_points'
                     WHEN abs(mean_wh - total_wh / n_points) > 0.001 THEN 'mean_mismatch'
                     WHEN representativity IS NULL OR representativity < 0.5 THEN 'low_representativity' END AS reason
      FROM profile_curves_load)
WHERE reason IS NOT NULL
