-- Kills and destroyed value per day of January 2025.
WITH month_facts AS (
    SELECT * FROM killmails
    WHERE kill_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND kill_datetime < TIMESTAMP '2025-02-01 00:00:00'
)
SELECT CAST(kill_datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS kills,
       CAST(sum(value) AS DECIMAL(30, 2)) AS destroyed_value
FROM month_facts WHERE kill_type = 'KILL' GROUP BY 1
