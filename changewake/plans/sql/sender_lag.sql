SELECT host, slot_name, sender.pid, sender.usename, sender.application_name, sender.state,
       positions[1] - positions[4] AS unsent_bytes, positions[4] - positions[5] AS unwritten_bytes,
       positions[5] - positions[6] AS unflushed_bytes,
       positions[6] - positions[7] AS unreplayed_bytes
FROM {{slot_polls}}
WHERE is_latest AND sender IS NOT NULL
