SELECT *, CASE WHEN rise < 0 THEN sample_value ELSE coalesce(rise, 0) END AS increase,
       time_bucket(INTERVAL 5 SECOND, scraped_at) + to_seconds(unnest(range(5, 65, 5)))
           AS window_end
FROM {{counter_steps}}
