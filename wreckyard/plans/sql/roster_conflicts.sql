-- Roster names listed on two or more lines, with the player of the last such line.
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
), per_line AS (
    SELECT DISTINCT lower(alias) AS alias_key, line_no, player_id FROM roster_names
)
SELECT alias_key, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT player_id) AS BIGINT) AS players,
       arg_max(player_id, line_no) AS winning_player_id,
       CAST(min(line_no) AS BIGINT) AS first_line, CAST(max(line_no) AS BIGINT) AS last_line
FROM per_line GROUP BY 1 HAVING count(*) >= 2
