-- Referenced ids the catalog cannot name, with the reason and how often they are referenced.
WITH latest AS (
    SELECT kind, id, name, group_id, fetched_at FROM catalog
    WHERE kind IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at DESC, name DESC NULLS LAST, group_id DESC NULLS LAST) = 1
), refs AS (
    SELECT 'character' AS kind, victim.character_id AS id FROM details
    UNION ALL SELECT 'corporation', victim.corporation_id FROM details
    UNION ALL SELECT 'system', solar_system_id FROM details
    UNION ALL SELECT 'type', victim.ship_type_id FROM details
    UNION ALL SELECT 'character', a.character_id FROM (SELECT unnest(attackers) AS a FROM details)
    UNION ALL SELECT 'corporation', a.corporation_id FROM (SELECT unnest(attackers) AS a FROM details)
), valid_refs AS (
    SELECT kind, id FROM refs WHERE id IS NOT NULL AND id <> 0
), counts AS (
    SELECT kind, id, count(*) AS refs FROM valid_refs GROUP BY 1, 2
), groups AS (
    SELECT 'group' AS kind, t.group_id AS id, count(*) AS refs
    FROM counts c JOIN latest t ON t.kind = 'type' AND t.id = c.id
    WHERE c.kind = 'type' AND t.group_id IS NOT NULL AND t.group_id <> 0
    GROUP BY 2
), wanted AS (SELECT * FROM counts UNION ALL SELECT * FROM groups)
SELECT w.kind, w.id, CASE WHEN l.kind IS NULL THEN 'missing' ELSE 'unnamed' END AS reason,
       CAST(w.refs AS BIGINT) AS "references"
FROM wanted w LEFT JOIN latest l USING (kind, id)
WHERE l.name IS NULL
