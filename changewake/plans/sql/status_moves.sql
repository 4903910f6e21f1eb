SELECT seq, id,
       lag(if(op = 'delete', NULL, status)) OVER (PARTITION BY id ORDER BY step) AS from_status,
       status AS to_status
FROM {{bootstrap_then_changes}}
WHERE op = 'delete' OR status IS NOT NULL
QUALIFY seq IS NOT NULL AND op != 'delete'
