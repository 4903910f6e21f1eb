WITH unwrapped AS (
    SELECT *,
           CASE WHEN json_exists(doc, '$.payload') THEN doc -> 'payload' ELSE doc END AS inner_doc
    FROM (SELECT *, try_cast(record_value AS JSON) AS doc FROM topic_records))
SELECT *, envelope ->> 'op' AS op,
       try_cast(envelope ->> '$.source.lsn' AS BIGINT) AS lsn,
       try_cast(envelope ->> if(op = 'd', '$.before.id', '$.after.id') AS BIGINT) AS id,
       timezone('UTC', epoch_ms(try_cast(envelope ->> '$.source.ts_ms' AS BIGINT))) AS commit_ts,
       timezone('UTC', epoch_ms(try_cast(envelope ->> 'ts_ms' AS BIGINT))) AS connector_ts,
       hex(try(from_base64(envelope ->> '$.after.amount'))) AS digits,
       try_cast((try_cast('0x' || digits AS BIGINT)
                 - if(digits >= '8', 1::BIGINT << 4 * length(digits), 0)) * 0.01
                AS DECIMAL(12, 2)) AS amount
FROM (SELECT *, CASE WHEN json_type(inner_doc) = 'OBJECT' THEN inner_doc END AS envelope
      FROM unwrapped)
