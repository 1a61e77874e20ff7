-- Stored fields that the kill's landed document contradicts.
WITH docs AS (
    SELECT *, CASE WHEN regexp_full_match(killmail_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(killmail_time, '%Y-%m-%dT%H:%M:%SZ') END AS landed_time
    FROM details WHERE killmail_id IS NOT NULL AND kill_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY killmail_id, kill_hash ORDER BY landed_at) = 1
), both_sides AS (
    SELECT k.*, d.landed_time, d.solar_system_id, d.victim.ship_type_id AS type_id, len(d.attackers) AS listed,
           nullif(d.victim.character_id, 0) AS character_id, nullif(d.victim.corporation_id, 0) AS landed_corporation_id
    FROM killmails k JOIN docs d USING (killmail_id, kill_hash)
    WHERE landed_time IS NOT NULL AND solar_system_id IS NOT NULL AND victim IS NOT NULL AND type_id IS NOT NULL
), latest AS (
    SELECT kind, id, arg_max(name, (fetched_at, name)) AS name FROM catalog WHERE name IS NOT NULL GROUP BY ALL
), fields AS (
    SELECT killmail_id, 'system' AS field, 'system' AS kind, solar_system_id AS id, system_name AS stored FROM both_sides LEFT JOIN systems USING (system_id)
    UNION ALL SELECT killmail_id, 'ship', 'type', type_id, ship_name FROM both_sides LEFT JOIN ships USING (ship_id)
    UNION ALL SELECT killmail_id, 'victim', 'character', character_id, pilot_name FROM both_sides LEFT JOIN pilots USING (pilot_id)
    UNION ALL SELECT killmail_id, 'corporation', 'corporation', landed_corporation_id, corporation_name
        FROM both_sides b LEFT JOIN corporations c ON b.victim_corporation_id = c.corporation_id
), counted AS (
    SELECT killmail_id, count(*) AS n FROM killmail_attackers GROUP BY 1
), compared AS (
    SELECT killmail_id, field, stored, CASE WHEN f.id IS NULL THEN 'Unknown' ELSE l.name END AS landed
    FROM fields f LEFT JOIN latest l ON f.kind = l.kind AND f.id = l.id
    WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.kind = f.kind AND c.id = f.id AND c.name = f.stored)
    UNION ALL SELECT killmail_id, 'time', strftime(kill_datetime, '%Y-%m-%d %H:%M:%S'), strftime(landed_time, '%Y-%m-%d %H:%M:%S') FROM both_sides
    UNION ALL SELECT killmail_id, 'kill_type', kill_type, CASE WHEN l.name = 'Quiet Meridian Salvage' THEN 'LOSS' ELSE 'KILL' END
        FROM both_sides b LEFT JOIN latest l ON l.kind = 'corporation' AND l.id = b.landed_corporation_id
    UNION ALL SELECT killmail_id, 'attackers', CAST(coalesce(n, 0) AS VARCHAR), CAST(coalesce(listed, 0) AS VARCHAR) FROM both_sides LEFT JOIN counted USING (killmail_id)
)
SELECT killmail_id, field, stored, landed FROM compared WHERE landed IS NOT NULL AND stored IS DISTINCT FROM landed
