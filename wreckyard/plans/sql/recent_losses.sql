-- Home-corporation 'Veyra' losses since 2025-03-26 with their system, newest first.
WITH losses AS (
    SELECT k.killmail_id, k.kill_hash, k.system_id, p.pilot_name, k.kill_datetime, k.value
    FROM killmails k
    JOIN pilots p ON k.pilot_id = p.pilot_id
    JOIN ships s ON k.ship_id = s.ship_id
    JOIN ship_types st ON s.ship_type_id = st.ship_type_id
    JOIN corporations c ON k.victim_corporation_id = c.corporation_id
    WHERE lower(c.corporation_name) = 'quiet meridian salvage' AND s.ship_name = 'Veyra'
      AND k.kill_datetime >= TIMESTAMP '2025-03-26 00:00:00'
)
SELECT l.killmail_id, l.kill_datetime, l.pilot_name, sy.system_name, l.value, l.kill_hash
FROM losses l LEFT JOIN systems sy ON l.system_id = sy.system_id
ORDER BY l.kill_datetime DESC
