WITH captured AS (
    FROM {{ingest_wal_transactions}}
    UNION ALL BY NAME FROM {{ingest_topic_envelopes}}
    UNION ALL BY NAME FROM {{ingest_webhook_requests}})
SELECT approach || if(contains(notes, 'filtered'), '-filtered', '') AS label,
       time_bucket(INTERVAL 5 SECOND, observed_at) AS window_start,
       count(*) AS events, median(latency_ms) AS median_ms
FROM captured
GROUP BY ALL
