-- Destroyed and lost value and 100 x destroyed / (destroyed + lost) in January 2025.
WITH month_facts AS (
    SELECT * FROM killmails
    WHERE kill_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND kill_datetime < TIMESTAMP '2025-02-01 00:00:00'
), v AS (
    SELECT coalesce(sum(value) FILTER (WHERE kill_type = 'KILL'), 0) AS destroyed,
           coalesce(sum(value) FILTER (WHERE kill_type = 'LOSS'), 0) AS lost
    FROM month_facts
)
SELECT CAST(destroyed AS DECIMAL(30, 2)) AS destroyed_value, CAST(lost AS DECIMAL(30, 2)) AS lost_value,
       CASE WHEN destroyed + lost > 0 THEN CAST(CAST((CAST(destroyed * 100 AS HUGEINT) * 2000 + CAST((destroyed + lost) * 100 AS HUGEINT)) // (2 * CAST((destroyed + lost) * 100 AS HUGEINT)) AS DECIMAL(38, 0)) / 10 AS DECIMAL(10, 1)) END AS efficiency,
       CASE WHEN CAST(destroyed AS DOUBLE) >= 1e12 THEN printf('%.2f', CAST(destroyed AS DOUBLE) / 1e12) || 'T' ELSE CASE WHEN CAST(destroyed AS DOUBLE) >= 1e9 THEN printf('%.2f', CAST(destroyed AS DOUBLE) / 1e9) || 'B' ELSE CASE WHEN CAST(destroyed AS DOUBLE) >= 1e6 THEN printf('%.2f', CAST(destroyed AS DOUBLE) / 1e6) || 'M' ELSE printf('%.2f', CAST(destroyed AS DOUBLE) / 1e3) || 'K' END END END AS destroyed_label,
       CASE WHEN CAST(lost AS DOUBLE) >= 1e12 THEN printf('%.2f', CAST(lost AS DOUBLE) / 1e12) || 'T' ELSE CASE WHEN CAST(lost AS DOUBLE) >= 1e9 THEN printf('%.2f', CAST(lost AS DOUBLE) / 1e9) || 'B' ELSE CASE WHEN CAST(lost AS DOUBLE) >= 1e6 THEN printf('%.2f', CAST(lost AS DOUBLE) / 1e6) || 'M' ELSE printf('%.2f', CAST(lost AS DOUBLE) / 1e3) || 'K' END END END AS lost_label
FROM v
