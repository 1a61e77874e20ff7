-- Ship name and group name of each victim ship type id, by two catalog hops.
WITH latest AS (
    SELECT kind, id, name, group_id, fetched_at FROM catalog
    WHERE kind IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at DESC, name DESC NULLS LAST, group_id DESC NULLS LAST) = 1
), ids AS (
    SELECT DISTINCT victim.ship_type_id AS ship_type_id FROM details WHERE victim.ship_type_id IS NOT NULL
)
SELECT i.ship_type_id, coalesce(t.name, 'Unknown') AS ship_name, coalesce(g.name, 'Unknown') AS group_name
FROM ids i
LEFT JOIN latest t ON t.kind = 'type' AND t.id = i.ship_type_id
LEFT JOIN latest g ON g.kind = 'group' AND g.id = t.group_id
