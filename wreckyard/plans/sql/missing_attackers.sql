-- Stored facts with no attacker row at all.
SELECT k.killmail_id, k.kill_hash FROM killmails k
WHERE NOT EXISTS (SELECT 1 FROM killmail_attackers a WHERE a.killmail_id = k.killmail_id)
