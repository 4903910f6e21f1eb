SELECT partition_no, record_offset, 'debezium' AS approach,
       CASE WHEN (envelope -> '$.after.id')::VARCHAR NOT IN ('null', '0', '""')
                THEN envelope ->> '$.after.id'
            WHEN (envelope -> 'ts_ms')::VARCHAR NOT IN ('null', '0', '""') THEN envelope ->> 'ts_ms'
            ELSE 'unknown' END AS source_event_id,
       commit_ts AS source_commit_ts, received_at AS observed_at,
       (epoch_us(received_at) - epoch_us(commit_ts)) / 1000 AS latency_ms,
       strlen(record_value)::INT AS payload_bytes, op AS operation,
       'debezium kafka consumer' || if(run_label != '', ' [' || run_label || ']', '') AS notes
FROM {{topic_envelopes}}
WHERE topic = 'dbserver1.public.orders' AND envelope IS NOT NULL
