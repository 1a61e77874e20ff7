-- Pages 1..10 of each run and corporation, ending before the first empty page or gap.
WITH page_kinds AS (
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
)
SELECT * FROM read_pages
