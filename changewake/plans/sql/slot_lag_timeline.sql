SELECT host, slot_name, taken_at, active, retained_bytes,
       positions[1] - positions[3] AS unconfirmed_bytes,
       retained_bytes - lag(retained_bytes) OVER (PARTITION BY host, slot_name ORDER BY taken_at)
           AS growth_bytes
FROM {{slot_polls}}
