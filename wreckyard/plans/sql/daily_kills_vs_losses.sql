-- Destroyed and lost value per day of January 2025.
WITH month_facts AS (
    SELECT * FROM killmails
    WHERE kill_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND kill_datetime < TIMESTAMP '2025-02-01 00:00:00'
)
SELECT CAST(kill_datetime AS DATE) AS day,
       CAST(coalesce(sum(value) FILTER (WHERE kill_type = 'KILL'), 0) AS DECIMAL(30, 2)) AS destroyed_value,
       CAST(coalesce(sum(value) FILTER (WHERE kill_type = 'LOSS'), 0) AS DECIMAL(30, 2)) AS lost_value
FROM month_facts WHERE kill_type IN ('KILL', 'LOSS') GROUP BY 1
