SELECT *
FROM {{topic_envelopes}}
WHERE topic = 'dbserver1.public.orders' AND op IN ('c', 'r', 'u', 'd')
  AND id IS NOT NULL AND lsn IS NOT NULL
