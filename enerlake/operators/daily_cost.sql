-- uses: reads_clean, reading_prices
-- Energy, price and cost per meter, Europe/Paris day and price period.
SELECT meter_ref, day, period, tariff, energy_wh, eur_per_kwh, energy_wh / 1000 * eur_per_kwh AS cost_eur
FROM (SELECT meter_ref, day, period, tariff, CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS energy_wh, eur_per_kwh
      FROM reads_clean JOIN reading_prices USING (meter_ref, ts) GROUP BY ALL)
