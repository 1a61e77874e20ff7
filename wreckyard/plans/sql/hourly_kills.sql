-- Kills per hour of day in January 2025, all 24 hours.
WITH month_facts AS (
    SELECT * FROM killmails
    WHERE kill_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND kill_datetime < TIMESTAMP '2025-02-01 00:00:00'
), hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h))
SELECT h.hour, CAST(count(f.killmail_id) AS BIGINT) AS kills
FROM hours h LEFT JOIN month_facts f ON hour(f.kill_datetime) = h.hour AND f.kill_type = 'KILL'
GROUP BY 1
