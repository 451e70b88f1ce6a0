-- uses: profile_curves_load
-- Slots, missing slots, energy and energy per metering point per curve and local day.
SELECT area_code, profile, power_band, local_day, count(*) AS n_slots,
       count(*) FILTER (WHERE total_wh IS NULL) AS n_missing, CAST(sum(total_wh) AS BIGINT) AS total_wh,
       CAST(sum(CAST(total_wh / n_points AS DECIMAL(30,12))) AS DOUBLE) AS wh_per_point
FROM profile_curves_load GROUP BY 1, 2, 3, 4
