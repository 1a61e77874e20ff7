-- Kills of one system with pauses of at most 60 minutes, as one row per engagement.
WITH flagged AS (
    SELECT *, CASE WHEN kill_datetime <= lag(kill_datetime) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens
    FROM killmails WHERE system_id IS NOT NULL
    WINDOW w AS (PARTITION BY system_id ORDER BY kill_datetime, killmail_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY system_id ORDER BY kill_datetime, killmail_id) AS fight FROM flagged
), present AS (
    SELECT system_id, fight, pilot_id FROM numbered
    UNION
    SELECT n.system_id, n.fight, a.pilot_id FROM numbered n JOIN killmail_attackers a USING (killmail_id)
), counted AS (
    SELECT system_id, fight, count(pilot_id) AS pilots FROM present
    WHERE pilot_id NOT IN (SELECT pilot_id FROM pilots WHERE pilot_name = 'Unknown')
    GROUP BY ALL
), fights AS (
    SELECT system_id, fight, min(kill_datetime) AS started_at, max(kill_datetime) AS ended_at,
           count(*) FILTER (WHERE kill_type = 'KILL') AS kills, count(*) FILTER (WHERE kill_type = 'LOSS') AS losses,
           CAST(coalesce(sum(value) FILTER (WHERE kill_type = 'KILL'), 0) AS DECIMAL(30, 2)) AS destroyed_value,
           CAST(coalesce(sum(value) FILTER (WHERE kill_type = 'LOSS'), 0) AS DECIMAL(30, 2)) AS lost_value
    FROM numbered GROUP BY ALL
)
SELECT system_id, started_at, ended_at, system_name, kills, losses, destroyed_value, lost_value, coalesce(pilots, 0) AS pilots
FROM fights LEFT JOIN counted USING (system_id, fight) LEFT JOIN systems USING (system_id)
