-- Ten home-corporation pilots with most kills taken part in during January 2025.
WITH month_facts AS (
    SELECT * FROM killmails
    WHERE kill_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND kill_datetime < TIMESTAMP '2025-02-01 00:00:00'
), home_rows AS (
    SELECT DISTINCT a.killmail_id, a.pilot_name
    FROM killmail_attackers a JOIN corporations c ON a.attacker_corporation_id = c.corporation_id
    WHERE a.pilot_id IS NOT NULL AND lower(c.corporation_name) = 'quiet meridian salvage'
), per_pilot AS (
    SELECT h.pilot_name, count(*) AS kills, sum(f.value) AS destroyed_value
    FROM home_rows h JOIN month_facts f ON f.killmail_id = h.killmail_id
    WHERE f.kill_type = 'KILL'
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY kills DESC, destroyed_value DESC, pilot_name) AS INTEGER) AS rank,
       pilot_name, CAST(kills AS BIGINT) AS kills, CAST(destroyed_value AS DECIMAL(30, 2)) AS destroyed_value
FROM per_pilot ORDER BY rank LIMIT 10
