WITH elements AS (
    SELECT *, unnest(listed) AS element, generate_subscripts(listed, 1) - 1 AS ordinal
    FROM (SELECT *, json_extract(doc, '$.change[*]') AS listed FROM {{wal_messages}})),
paired AS (
    SELECT *, element ->> 'kind' AS kind,
           list_zip(json_extract_string(element, '$.columnnames[*]'),
                    json_extract_string(element, '$.columnvalues[*]'), true) AS pairs
    FROM elements)
SELECT *,
       [pair[2] FOR pair IN pairs IF pair[1] = 'id'][-1] AS id_text,
       [pair[2] FOR pair IN pairs IF pair[1] = 'customer_id'][-1] AS customer_id,
       [pair[2] FOR pair IN pairs IF pair[1] = 'amount'][-1] AS amount,
       [pair[2] FOR pair IN pairs IF pair[1] = 'currency'][-1] AS currency,
       [pair[2] FOR pair IN pairs IF pair[1] = 'status'][-1] AS status,
       try_cast(CASE WHEN kind = 'delete' THEN element ->> '$.oldkeys.keyvalues[0]'
                     ELSE id_text END AS BIGINT) AS id
FROM paired
