-- Current catalog row per kind and id: the latest fetch wins.
WITH latest AS (
    SELECT kind, id, name, group_id, fetched_at FROM catalog
    WHERE kind IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at DESC, name DESC NULLS LAST, group_id DESC NULLS LAST) = 1
)
SELECT * FROM latest
