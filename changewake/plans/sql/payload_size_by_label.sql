SELECT label, count(*) AS sized_events, avg(payload_bytes) AS avg_payload_bytes
FROM {{labelled_events}}
WHERE payload_bytes IS NOT NULL
GROUP BY ALL
