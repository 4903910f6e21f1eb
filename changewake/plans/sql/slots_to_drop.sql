SELECT host, slot_name, retained_bytes,
       max(taken_at) FILTER (active) OVER (PARTITION BY host, slot_name) AS last_active_at
FROM {{slot_polls}}
QUALIFY is_latest AND NOT active AND slot_name IN ('wal2json_slot', 'debezium_slot', 'drasi_slot')
