SELECT from_status, to_status, count(*) AS moves FROM {{status_moves}} GROUP BY ALL
