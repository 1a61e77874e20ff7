-- New feed entries whose kill is at or before the newest stored kill.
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
), w AS (SELECT max(kill_datetime) AS wm FROM killmails), fresh AS (
    SELECT killmail_id, kill_hash, min(fetched_at) AS first_fetched
    FROM validated
    WHERE reason IS NULL AND pos > 0
      AND killmail_id NOT IN (SELECT killmail_id FROM killmails)
      AND kill_hash NOT IN (SELECT kill_hash FROM killmails)
    GROUP BY 1, 2
), timed AS (
    SELECT killmail_id, kill_hash, arg_min(t, landed_at) AS kill_datetime FROM (
        SELECT killmail_id, kill_hash, landed_at, CASE WHEN regexp_full_match(killmail_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(killmail_time, '%Y-%m-%dT%H:%M:%SZ') END AS t FROM details
    ) WHERE t IS NOT NULL GROUP BY 1, 2
)
SELECT f.killmail_id, f.kill_hash, t.kill_datetime, f.first_fetched,
       CAST((epoch_us(w.wm) - epoch_us(t.kill_datetime)) // 3600000000 AS BIGINT) AS hours_late
FROM fresh f JOIN timed t USING (killmail_id, kill_hash), w
WHERE t.kill_datetime <= w.wm
