-- Readable facts whose system, pilot, ship and ship type all exist.
SELECT k.killmail_id, k.kill_datetime, sy.system_name, p.pilot_name, s.ship_name, st.type_name, k.value, k.kill_type
FROM killmails k
JOIN systems sy ON k.system_id = sy.system_id
JOIN pilots p ON k.pilot_id = p.pilot_id
JOIN ships s ON k.ship_id = s.ship_id
JOIN ship_types st ON s.ship_type_id = st.ship_type_id
