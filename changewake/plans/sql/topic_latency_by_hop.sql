WITH first_deliveries AS (
    SELECT topic, epoch_us(commit_ts) AS committed, epoch_us(connector_ts) AS connected,
           epoch_us(broker_ts) AS brokered, epoch_us(received_at) AS received
    FROM {{topic_envelopes}}
    QUALIFY received_at = min(received_at) OVER (PARTITION BY topic, partition_no, record_offset)),
hops AS (
    SELECT topic, unnest(['connector', 'broker', 'consumer', 'total']) AS hop,
           unnest([connected - committed, brokered - connected, received - brokered,
                   received - committed]) / 1000 AS ms
    FROM first_deliveries WHERE committed IS NOT NULL AND connected IS NOT NULL)
SELECT topic, hop, count(*) AS records, avg(ms) AS avg_ms, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms
FROM hops
GROUP BY ALL
