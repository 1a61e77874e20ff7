-- Twenty ship types with most destroyed value in January 2025, with share of the leader.
WITH month_facts AS (
    SELECT * FROM killmails
    WHERE kill_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND kill_datetime < TIMESTAMP '2025-02-01 00:00:00'
), typed AS (
    SELECT st.type_name, f.value
    FROM month_facts f
    JOIN systems sy ON f.system_id = sy.system_id
    JOIN pilots p ON f.pilot_id = p.pilot_id
    JOIN ships s ON f.ship_id = s.ship_id
    JOIN ship_types st ON s.ship_type_id = st.ship_type_id
    WHERE f.kill_type = 'KILL'
), per_type AS (
    SELECT type_name, count(*) AS kills, sum(value) AS destroyed_value FROM typed GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY destroyed_value DESC, type_name) AS rank,
           max(destroyed_value) OVER () AS leader
    FROM per_type
)
SELECT CAST(rank AS INTEGER) AS rank, type_name, CAST(kills AS BIGINT) AS kills,
       CAST(destroyed_value AS DECIMAL(30, 2)) AS destroyed_value,
       CAST((CAST(destroyed_value * 100 AS HUGEINT) * 200 + CAST(leader * 100 AS HUGEINT)) // (2 * CAST(leader * 100 AS HUGEINT)) AS INTEGER) AS share
FROM ranked WHERE rank <= 20 ORDER BY rank
