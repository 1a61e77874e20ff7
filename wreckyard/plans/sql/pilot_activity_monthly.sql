-- Per home-corporation pilot and month: kills, final blows, damage and destroyed value.
WITH home_rows AS (
    SELECT a.killmail_id, a.pilot_name, coalesce(a.final_blow, false) AS final_blow, a.damage_done
    FROM killmail_attackers a JOIN corporations c ON a.attacker_corporation_id = c.corporation_id
    WHERE a.pilot_id IS NOT NULL AND lower(c.corporation_name) = 'quiet meridian salvage'
), per_kill AS (
    SELECT h.pilot_name, h.killmail_id, strftime(k.kill_datetime, '%Y-%m') AS month, k.value,
           bool_or(h.final_blow) AS final_blow, sum(h.damage_done) AS damage
    FROM home_rows h JOIN killmails k ON k.killmail_id = h.killmail_id
    WHERE k.kill_type = 'KILL'
    GROUP BY 1, 2, 3, 4
)
SELECT pilot_name, month, CAST(count(*) AS BIGINT) AS kills,
       CAST(count(*) FILTER (WHERE final_blow) AS BIGINT) AS final_blows,
       CAST(coalesce(sum(damage), 0) AS DECIMAL(30, 2)) AS damage,
       CAST(sum(value) AS DECIMAL(30, 2)) AS destroyed_value
FROM per_kill GROUP BY 1, 2
