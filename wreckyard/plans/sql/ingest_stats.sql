-- Per page read by the rescan: valid, known and invalid entries, plus a total row.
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
), page_kinds AS (
    SELECT run_id, corporation_id, page,
           coalesce(json_type(body) = 'ARRAY' AND json_array_length(body) = 0, false) AS is_empty
    FROM feed_pages WHERE page BETWEEN 1 AND 10
), page_flags AS (
    SELECT *, CASE WHEN is_empty OR page <> row_number() OVER (PARTITION BY run_id, corporation_id ORDER BY page) THEN 1 ELSE 0 END AS stop
    FROM page_kinds
), read_pages AS (
    SELECT run_id, corporation_id, page FROM (
        SELECT *, max(stop) OVER (PARTITION BY run_id, corporation_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS stopped
        FROM page_flags
    ) WHERE stopped = 0
), tagged AS (
    SELECT v.run_id, v.corporation_id, v.page, v.reason,
           v.reason IS NULL AND (v.killmail_id IN (SELECT killmail_id FROM killmails)
                                 OR v.kill_hash IN (SELECT kill_hash FROM killmails)) AS known
    FROM validated v SEMI JOIN read_pages p USING (run_id, corporation_id, page)
    WHERE v.pos > 0
), per_page AS (
    SELECT p.run_id, p.corporation_id, p.page,
           count(t.run_id) FILTER (WHERE t.reason IS NULL) AS valid,
           count(t.run_id) FILTER (WHERE t.reason IS NULL AND t.known) AS known,
           count(t.run_id) FILTER (WHERE t.reason IS NOT NULL) AS invalid
    FROM read_pages p LEFT JOIN tagged t USING (run_id, corporation_id, page)
    GROUP BY 1, 2, 3
)
SELECT run_id, corporation_id, page, CAST(valid AS BIGINT) AS valid, CAST(known AS BIGINT) AS known, CAST(invalid AS BIGINT) AS invalid
FROM per_page
UNION ALL
SELECT NULL, NULL, NULL, CAST(sum(valid) AS BIGINT), CAST(sum(known) AS BIGINT), CAST(sum(invalid) AS BIGINT) FROM per_page
