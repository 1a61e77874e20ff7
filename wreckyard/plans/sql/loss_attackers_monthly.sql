-- Per attacker corporation and month: stored losses it took part in, final blows, pilots and lost value.
WITH losses AS (
    SELECT killmail_id, value, strftime(kill_datetime, '%Y-%m') AS month FROM killmails WHERE kill_type = 'LOSS'
), attacker_rows AS (
    SELECT a.killmail_id, c.corporation_name, a.pilot_id, coalesce(a.final_blow, false) AS final_blow
    FROM killmail_attackers a JOIN corporations c ON a.attacker_corporation_id = c.corporation_id
), per_kill AS (
    SELECT r.corporation_name, r.killmail_id, l.month, l.value, bool_or(r.final_blow) AS final_blow
    FROM attacker_rows r JOIN losses l USING (killmail_id)
    GROUP BY 1, 2, 3, 4
), pilots AS (
    SELECT r.corporation_name, l.month, count(DISTINCT r.pilot_id) AS pilots
    FROM attacker_rows r JOIN losses l USING (killmail_id)
    GROUP BY 1, 2
)
SELECT k.corporation_name, k.month, CAST(count(*) AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE k.final_blow) AS BIGINT) AS final_blows,
       CAST(coalesce(max(p.pilots), 0) AS BIGINT) AS pilots,
       CAST(sum(k.value) AS DECIMAL(30, 2)) AS lost_value
FROM per_kill k LEFT JOIN pilots p USING (corporation_name, month)
GROUP BY 1, 2
