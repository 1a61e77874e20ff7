-- Stored killmails whose value differs from a value the feed reported for the same id.
WITH arrays AS (
    SELECT run_id, corporation_id, page, fetched_at, CAST(body AS JSON[]) AS elems
    FROM feed_pages WHERE json_type(body) = 'ARRAY'
), array_elements AS (
    SELECT run_id, corporation_id, page, fetched_at, CAST(generate_subscripts(elems, 1) AS INTEGER) AS pos,
           unnest(elems) AS e
    FROM arrays
), all_elements AS (
    SELECT * FROM array_elements
    UNION ALL
    SELECT run_id, corporation_id, page, fetched_at, 0 AS pos, CAST(body AS JSON) AS e
    FROM feed_pages WHERE json_type(body) = 'OBJECT'
), elements AS (
    SELECT run_id, corporation_id, page, fetched_at, pos,
           json_type(e) = 'OBJECT' AS is_object,
           coalesce(json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'error'), false) AS has_error,
           CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.error') END AS error,
           CASE WHEN json_type(e, '$.killmail_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(e, '$.killmail_id') AS BIGINT) END AS killmail_id,
           CASE WHEN json_type(e, '$.zkb.hash') = 'VARCHAR' THEN json_extract_string(e, '$.zkb.hash') END AS kill_hash,
           CASE WHEN json_type(e, '$.zkb.totalValue') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$.zkb.totalValue') AS DECIMAL(20, 2)) END AS total_value,
           CASE WHEN json_type(e, '$.zkb.totalValue') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$.zkb.totalValue') AS DOUBLE) END AS total_value_double
    FROM all_elements
), validated AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'not_object'
                WHEN has_error THEN 'error'
                WHEN coalesce(killmail_id, 0) = 0 THEN 'missing_id'
                WHEN coalesce(kill_hash, '') = '' THEN 'missing_hash'
                WHEN total_value IS NULL THEN 'missing_value'
           END AS reason
    FROM elements
), differing AS (
    SELECT k.killmail_id, k.value AS stored_value, v.total_value_double
    FROM validated v JOIN killmails k ON v.killmail_id = k.killmail_id
    WHERE v.reason IS NULL AND v.pos > 0 AND (v.total_value_double <> CAST(k.value AS DOUBLE) OR v.total_value <> k.value)
)
SELECT killmail_id, stored_value, CAST(count(*) AS BIGINT) AS differing_entries,
       min(total_value_double) AS min_feed_value, max(total_value_double) AS max_feed_value
FROM differing GROUP BY 1, 2
