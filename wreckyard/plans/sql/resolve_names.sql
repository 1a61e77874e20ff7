-- Latest catalog name of every id the documents reference, Unknown on a miss.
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
)
SELECT r.kind, r.id, coalesce(l.name, 'Unknown') AS name
FROM (SELECT DISTINCT kind, id FROM valid_refs) r LEFT JOIN latest l USING (kind, id)
