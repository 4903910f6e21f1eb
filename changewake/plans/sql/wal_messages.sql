SELECT *, {{time_of_text}} AS commit_ts
FROM (
    SELECT *, doc ->> 'timestamp' AS time_text
    FROM (SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                         THEN try_cast(payload AS JSON) END AS doc
          FROM wal_transactions))
