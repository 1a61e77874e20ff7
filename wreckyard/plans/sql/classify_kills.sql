-- KILL or LOSS per document by the victim's corporation. The home corporation is the feed
-- corporation the catalog names Quiet Meridian Salvage, else the one with most feed entries.
WITH docs AS (
    SELECT * FROM details WHERE killmail_id IS NOT NULL AND kill_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY killmail_id, kill_hash ORDER BY landed_at) = 1
), home AS (
    SELECT f.corporation_id
    FROM feed_pages f
    LEFT JOIN (SELECT DISTINCT id FROM catalog WHERE kind = 'corporation' AND name = 'Quiet Meridian Salvage') t
           ON t.id = f.corporation_id
    GROUP BY f.corporation_id
    ORDER BY max(CASE WHEN t.id IS NOT NULL THEN 1 ELSE 0 END) DESC,
             sum(coalesce(json_array_length(f.body), 0)) DESC, f.corporation_id
    LIMIT 1
)
SELECT killmail_id, kill_hash,
       CASE WHEN victim.corporation_id IS NOT DISTINCT FROM (SELECT corporation_id FROM home) THEN 'LOSS' ELSE 'KILL' END AS kill_type
FROM docs
