SELECT approach, label, window_start, count(*) AS events FROM {{labelled_events}} GROUP BY ALL
