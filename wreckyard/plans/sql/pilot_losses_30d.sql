-- Per pilot: home-corporation 'Veyra' losses since 2025-03-26.
WITH losses AS (
    SELECT k.killmail_id, k.kill_hash, k.system_id, p.pilot_name, k.kill_datetime, k.value
    FROM killmails k
    JOIN pilots p ON k.pilot_id = p.pilot_id
    JOIN ships s ON k.ship_id = s.ship_id
    JOIN ship_types st ON s.ship_type_id = st.ship_type_id
    JOIN corporations c ON k.victim_corporation_id = c.corporation_id
    WHERE lower(c.corporation_name) = 'quiet meridian salvage' AND s.ship_name = 'Veyra'
      AND k.kill_datetime >= TIMESTAMP '2025-03-26 00:00:00'
), pilot_stats AS (
    SELECT pilot_name, count(*) AS losses, sum(value) AS total_value,
           min(kill_datetime) AS first_loss, max(kill_datetime) AS last_loss
    FROM losses GROUP BY 1
)
SELECT pilot_name, CAST(losses AS BIGINT) AS losses, CAST(total_value AS DECIMAL(30, 2)) AS total_value,
       CAST(CAST((CAST(total_value * 100 AS HUGEINT) * 2 + losses) // (2 * losses) AS DECIMAL(38, 0)) / 100 AS DECIMAL(30, 2)) AS average_value, first_loss, last_loss
FROM pilot_stats
