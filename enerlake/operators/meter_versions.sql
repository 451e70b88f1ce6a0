-- Contract versions, one per meter and start date, town names trimmed and upper-cased.
SELECT DISTINCT ON (meter_ref, valid_from)
       meter_ref, valid_from, valid_to, profile, power_band, subscribed_kva, tariff, offpeak_code,
       station_id, upper(trim(commune, ' ')) AS commune, postcode, valid_to IS NULL AS current
FROM meters
