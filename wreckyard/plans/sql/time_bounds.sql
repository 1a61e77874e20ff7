-- Oldest and newest stored event time.
SELECT min(kill_datetime) AS oldest, max(kill_datetime) AS newest FROM killmails
