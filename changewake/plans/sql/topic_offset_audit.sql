WITH offsets AS (
    SELECT topic, partition_no, record_offset, count(*) AS deliveries,
           bool_or(record_value IS NULL) AS tombstone,
           lead(record_offset) OVER (PARTITION BY topic, partition_no ORDER BY record_offset)
               - record_offset - 1 AS gap
    FROM topic_records GROUP BY topic, partition_no, record_offset)
SELECT topic, partition_no, sum(deliveries)::BIGINT AS deliveries, count(*) AS records,
       (sum(deliveries) - count(*))::BIGINT AS redeliveries,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       last_offset - first_offset + 1 - records AS missing_offsets,
       count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (tombstone) AS tombstones
FROM offsets
GROUP BY topic, partition_no
