-- uses: register_periods_spread
-- Half-hourly load estimated from the register alone.
SELECT meter_ref, ts, est_wh, basis FROM register_periods_spread
