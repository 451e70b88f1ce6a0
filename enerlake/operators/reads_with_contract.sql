-- uses: reads_clean, meter_versions
-- Each clean reading with the covering version of the latest start date.
SELECT meter_ref, channel, ts, value_wh, profile, power_band, subscribed_kva, tariff, offpeak_code, station_id
FROM (SELECT r.meter_ref, r.channel, r.ts, r.value_wh, v.profile, v.power_band, v.subscribed_kva, v.tariff,
             v.offpeak_code, v.station_id,
             row_number() OVER (PARTITION BY r.meter_ref, r.channel, r.ts ORDER BY v.valid_from DESC) AS rn
      FROM (SELECT *, CAST(timezone('Europe/Paris', ts) AS DATE) AS day FROM reads_clean) r
      JOIN meter_versions v
        ON trim(v.meter_ref, ' ') = r.meter_ref AND v.valid_from <= r.day
       AND (v.valid_to IS NULL OR r.day <= v.valid_to))
WHERE rn = 1
