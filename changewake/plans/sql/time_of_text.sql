-- The instant that the outer query's column `time_text` states.
SELECT CASE
    WHEN regexp_full_match(time_text, iso || '(Z|[+-]\d\d(:\d\d)?)')
        THEN try_cast(time_text AS TIMESTAMPTZ)
    WHEN regexp_full_match(time_text, iso) THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
    ELSE timezone('UTC', try_strptime(time_text, ['%Y/%m/%d %H:%M:%S', '%d %b %Y %H:%M:%S'])) END
FROM (SELECT '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?' AS iso)
