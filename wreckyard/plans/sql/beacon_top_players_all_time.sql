-- All-time 'Mobile Salvage Beacon' loss leaderboard of the home corporation.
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
    WHERE lower(c.corporation_name) = 'quiet meridian salvage' AND s.ship_name = 'Mobile Salvage Beacon'
), pilot_stats AS (
    SELECT pilot_name, count(*) AS losses, sum(value) AS total_value,
           min(kill_datetime) AS first_loss, max(kill_datetime) AS last_loss
    FROM losses GROUP BY 1
), players AS (
    SELECT r.player_id,
           sum(ps.losses) AS losses,
           sum(ps.total_value) AS total_value,
           min(ps.first_loss) AS first_loss,
           max(ps.last_loss) AS last_loss,
           count(*) AS character_count,
           string_agg(ps.pilot_name, ', ' ORDER BY ps.pilot_name) AS characters,
           max(ps.losses) AS best_losses,
           arg_max(ps.total_value, (ps.losses, ps.total_value)) AS best_value
    FROM pilot_stats ps JOIN roster r ON lower(ps.pilot_name) = r.alias_key
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY losses DESC, best_losses DESC, best_value DESC, p.player_id) AS INTEGER) AS rank,
       p.player_id, m.main_character, CAST(losses AS BIGINT) AS losses,
       CAST(total_value AS DECIMAL(30, 2)) AS total_value, characters,
       strftime(first_loss, '%Y-%m-%d') || ' à ' || strftime(last_loss, '%Y-%m-%d') AS period
FROM players p LEFT JOIN mains m ON p.player_id = m.player_id
ORDER BY rank
LIMIT 10
