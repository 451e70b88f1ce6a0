-- Every delivered reading line typed, with the first failing check (null when valid).
-- Local wall times are resolved by trying the summer offset (+02:00) first and
-- then the winter offset (+01:00), keeping the first that maps back to the same
-- wall time: the earlier instant of the repeated autumn hour, nothing for a
-- spring-gap time.
SELECT read_id, meter_ref, channel, ts, value_wh, status, file_name, received_at,
       CASE WHEN meter_ref IS NULL OR meter_ref = '' THEN 'missing_meter'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN num IS NULL THEN 'bad_value'
            WHEN value_wh < 0 THEN 'negative_value'
            WHEN value_wh > 1000000 THEN 'implausible_value' END AS reason
FROM (
  SELECT *, CASE WHEN lower(unit) = 'kwh' THEN num * 1000.0 ELSE num END AS value_wh
  FROM (
    SELECT read_id, trim(meter_ref, ' ') AS meter_ref, channel, status, file_name, received_at, unit,
           CASE WHEN regexp_full_match(replace(value_text, ',', '.'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(replace(value_text, ',', '.')) AS DOUBLE) END AS num,
           coalesce(
             CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
                  THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S%z') END,
             CASE WHEN timezone('Europe/Paris', timezone('UTC', wall) - INTERVAL 2 HOUR) = wall
                  THEN timezone('UTC', wall) - INTERVAL 2 HOUR
                  WHEN timezone('Europe/Paris', timezone('UTC', wall) - INTERVAL 1 HOUR) = wall
                  THEN timezone('UTC', wall) - INTERVAL 1 HOUR END) AS ts
    FROM (
      SELECT *, coalesce(
               CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(ts_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                    THEN try_strptime(ts_text, '%d/%m/%Y %H:%M') END) AS wall
      FROM meter_reads)))
