-- Killmails whose attacker rows repeat an identical attacker.
WITH per AS (
    SELECT killmail_id, count(*) AS attacker_rows,
           count(DISTINCT (pilot_id, pilot_name, attacker_corporation_id, final_blow, damage_done)) AS distinct_attackers
    FROM killmail_attackers GROUP BY 1
)
SELECT killmail_id, CAST(attacker_rows AS BIGINT) AS attacker_rows, CAST(distinct_attackers AS BIGINT) AS distinct_attackers,
       CAST(attacker_rows - distinct_attackers AS BIGINT) AS extra_rows
FROM per WHERE attacker_rows > distinct_attackers
