-- The hour of day with most kills in January 2025, earliest on a tie.
WITH month_facts AS (
    SELECT * FROM killmails
    WHERE kill_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND kill_datetime < TIMESTAMP '2025-02-01 00:00:00'
), hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h)), hourly AS (
    SELECT h.hour, count(f.killmail_id) AS kills
    FROM hours h LEFT JOIN month_facts f ON hour(f.kill_datetime) = h.hour AND f.kill_type = 'KILL'
    GROUP BY 1
)
SELECT lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS peak_hour, CAST(kills AS BIGINT) AS kills
FROM hourly ORDER BY kills DESC, hour LIMIT 1
