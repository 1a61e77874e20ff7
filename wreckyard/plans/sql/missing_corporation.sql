-- Stored facts whose victim corporation is null.
SELECT killmail_id, kill_hash FROM killmails WHERE victim_corporation_id IS NULL
