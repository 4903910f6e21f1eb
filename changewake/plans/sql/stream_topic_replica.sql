SELECT id, envelope ->> '$.after.customer_id' AS customer_id, amount,
       envelope ->> '$.after.currency' AS currency, envelope ->> '$.after.status' AS status,
       (SELECT {{time_of_text}} FROM (SELECT envelope ->> '$.after.created_at' AS time_text))
           AS created_at,
       (SELECT {{time_of_text}} FROM (SELECT envelope ->> '$.after.updated_at' AS time_text))
           AS updated_at,
       lsn AS last_lsn
FROM {{last_topic_changes}}
WHERE op != 'd'
