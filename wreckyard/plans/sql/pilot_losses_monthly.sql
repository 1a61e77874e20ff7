-- Per month and pilot: home-corporation 'Veyra' losses since 2024-04-25.
WITH losses AS (
    SELECT k.killmail_id, k.kill_hash, k.system_id, p.pilot_name, k.kill_datetime, k.value
    FROM killmails k
    JOIN pilots p ON k.pilot_id = p.pilot_id
    JOIN ships s ON k.ship_id = s.ship_id
    JOIN ship_types st ON s.ship_type_id = st.ship_type_id
    JOIN corporations c ON k.victim_corporation_id = c.corporation_id
    WHERE lower(c.corporation_name) = 'quiet meridian salvage' AND s.ship_name = 'Veyra'
      AND k.kill_datetime >= TIMESTAMP '2024-04-25 00:00:00'
)
SELECT strftime(kill_datetime, '%Y-%m') AS month, pilot_name, CAST(count(*) AS BIGINT) AS losses,
       CAST(sum(value) AS DECIMAL(30, 2)) AS total_value
FROM losses GROUP BY 1, 2
