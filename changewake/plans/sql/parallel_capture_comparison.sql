WITH measured AS (
    SELECT approach AS name, latency_ms FROM {{ingest_wal_transactions}}
    UNION ALL SELECT approach, latency_ms FROM {{ingest_topic_envelopes}}
    UNION ALL SELECT approach, latency_ms FROM {{ingest_webhook_requests}})
SELECT name AS approach, * EXCLUDE (name) FROM {{rounded_latencies}}
