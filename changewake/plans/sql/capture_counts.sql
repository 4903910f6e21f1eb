SELECT approach, count(*) AS total_events,
       count(*) FILTER (contains(notes, 'filtered')) AS filtered_events,
       count(*) FILTER (NOT contains(notes, 'filtered')) AS unfiltered_events
FROM benchmark_events
GROUP BY ALL
