-- Kills and losses per system and month over all stored killmails.
WITH per AS (
    SELECT system_id, strftime(kill_datetime, '%Y-%m') AS month,
           count(*) FILTER (WHERE kill_type = 'KILL') AS kills,
           count(*) FILTER (WHERE kill_type = 'LOSS') AS losses,
           coalesce(sum(value) FILTER (WHERE kill_type = 'KILL'), 0) AS destroyed_value,
           coalesce(sum(value) FILTER (WHERE kill_type = 'LOSS'), 0) AS lost_value
    FROM killmails GROUP BY 1, 2
)
SELECT p.system_id, p.month, s.system_name, CAST(kills AS BIGINT) AS kills, CAST(losses AS BIGINT) AS losses,
       CAST(destroyed_value AS DECIMAL(30, 2)) AS destroyed_value, CAST(lost_value AS DECIMAL(30, 2)) AS lost_value
FROM per p LEFT JOIN systems s ON p.system_id = s.system_id
