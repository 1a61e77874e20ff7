-- One row per attacker element of every deduplicated document.
WITH docs AS (
    SELECT * FROM details WHERE killmail_id IS NOT NULL AND kill_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY killmail_id, kill_hash ORDER BY landed_at) = 1
), exploded AS (
    SELECT killmail_id, kill_hash, CAST(generate_subscripts(attackers, 1) AS INTEGER) AS attacker_pos, unnest(attackers) AS a
    FROM docs
)
SELECT killmail_id, kill_hash, attacker_pos,
       nullif(a.character_id, 0) AS character_id, nullif(a.corporation_id, 0) AS corporation_id,
       coalesce(a.final_blow, false) AS final_blow, coalesce(a.damage_done, 0)::DECIMAL(20, 2) AS damage_done
FROM exploded
