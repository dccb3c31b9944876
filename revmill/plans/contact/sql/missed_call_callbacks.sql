WITH calls AS (
    SELECT DISTINCT interaction_id, interaction_at, direction, status,
           right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) AS caller
    FROM interactions
    WHERE interaction = 'call' AND interaction_at IS NOT NULL AND length(caller) = 10)
SELECT interaction_id, missed_at, callback_id, callback_at,
       (epoch_us(callback_at) - epoch_us(missed_at)) // 1000000 AS wait_seconds
FROM (SELECT caller, interaction_id, interaction_at AS missed_at
      FROM calls WHERE direction = 'inbound' AND status = 'not_answered') AS missed
ASOF LEFT JOIN (SELECT caller, interaction_at AS callback_at, min(interaction_id) AS callback_id
                FROM calls WHERE direction = 'outbound' GROUP BY ALL) AS returned
  ON returned.caller = missed.caller AND missed_at < callback_at
