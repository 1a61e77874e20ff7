-- Per roster player and month: 'Veyra' losses since 2024-04-25.
WITH roster_fields AS (
    SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
    FROM roster_lines
), roster_lines_parsed AS (
    SELECT line_no,
           regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS player_id,
           list_filter(list_transform(f[2:], lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS names
    FROM roster_fields WHERE len(f) >= 2
), roster_names AS (
    SELECT line_no, player_id, names[1] AS main, unnest(names) AS alias, generate_subscripts(names, 1) AS pos
    FROM roster_lines_parsed
), roster AS (
    SELECT lower(alias) AS alias_key, arg_max(player_id, line_no * 100000 + pos) AS player_id
    FROM roster_names GROUP BY 1
), mains AS (
    SELECT player_id, arg_max(names[1], line_no) AS main_character
    FROM roster_lines_parsed WHERE names[1] IS NOT NULL GROUP BY 1
), losses AS (
    SELECT k.killmail_id, k.kill_hash, k.system_id, p.pilot_name, k.kill_datetime, k.value
    FROM killmails k
    JOIN pilots p ON k.pilot_id = p.pilot_id
    JOIN ships s ON k.ship_id = s.ship_id
    JOIN ship_types st ON s.ship_type_id = st.ship_type_id
    JOIN corporations c ON k.victim_corporation_id = c.corporation_id
    WHERE lower(c.corporation_name) = 'quiet meridian salvage' AND s.ship_name = 'Veyra'
      AND k.kill_datetime >= TIMESTAMP '2024-04-25 00:00:00'
)
SELECT r.player_id, strftime(l.kill_datetime, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS losses
FROM losses l JOIN roster r ON lower(l.pilot_name) = r.alias_key
GROUP BY 1, 2
