SELECT DISTINCT *,
       regexp_extract_all(labels, '(?:^|,)datname="([^"]*)"', 1)[1] AS datname,
       regexp_extract_all(labels, '(?:^|,)cpu="([^"]*)"', 1)[1] AS cpu,
       regexp_extract_all(labels, '(?:^|,)mode="([^"]*)"', 1)[1] AS mode,
       regexp_extract_all(labels, '(?:^|,)device="([^"]*)"', 1)[1] AS device,
       timezone('UTC', scraped_at)::DATE AS scrape_date
FROM metric_samples
WHERE isfinite(sample_value)
