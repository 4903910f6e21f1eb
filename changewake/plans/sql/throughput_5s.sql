SELECT approach, window_start, count(*) AS events_in_window FROM {{labelled_events}} GROUP BY ALL
