-- Money label of every stored value: two decimals and a K, M or B suffix.
SELECT killmail_id, CASE WHEN CAST(value AS DOUBLE) >= 1e9 THEN printf('%.2f', CAST(value AS DOUBLE) / 1e9) || 'B' ELSE CASE WHEN CAST(value AS DOUBLE) >= 1e6 THEN printf('%.2f', CAST(value AS DOUBLE) / 1e6) || 'M' ELSE printf('%.2f', CAST(value AS DOUBLE) / 1e3) || 'K' END END AS value_label FROM killmails
