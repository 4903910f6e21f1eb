SELECT * FROM {{last_day_events}} ORDER BY observed_at DESC, id DESC LIMIT 200000
