-- uses: reads_validated, reading_prices
-- Every billing run from scratch: the readings it knows, their cost per month, and what earlier runs billed.
WITH l AS (SELECT *, CAST(date_trunc('month', timezone('Europe/Paris', received_at)) + INTERVAL 1 MONTH AS DATE) AS first_run
           FROM reads_validated WHERE reason IS NULL),
k AS (SELECT run_day, l.* FROM l JOIN (SELECT DISTINCT first_run AS run_day FROM l) ON first_run <= run_day
      QUALIFY row_number() OVER (PARTITION BY run_day, meter_ref, channel, ts ORDER BY received_at DESC, read_id DESC) = 1),
b AS (SELECT run_day, meter_ref, CAST(date_trunc('month', day) AS DATE) AS month,
             CAST(sum(CAST(value_wh AS DECIMAL(24,6))) AS DOUBLE) AS energy_wh,
             coalesce(CAST(sum(CAST(value_wh / 1000 * eur_per_kwh AS DECIMAL(38,12))) AS DOUBLE), 0) AS total_eur, max(first_run) AS newest
      FROM k JOIN reading_prices USING (meter_ref, ts) GROUP BY 1, 2, 3)
SELECT run_day, meter_ref, month, energy_wh, total_eur, previous_eur, total_eur - previous_eur AS billed_eur
FROM (SELECT *, coalesce(lag(total_eur) OVER (PARTITION BY meter_ref, month ORDER BY run_day), 0) AS previous_eur
      FROM b WHERE newest = run_day)
