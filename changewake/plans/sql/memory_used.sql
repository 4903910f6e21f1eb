WITH samples AS {{load_metric_samples}}
SELECT host, labels, scraped_at, total.sample_value AS total_bytes,
       available.sample_value AS available_bytes, total_bytes - available_bytes AS used_bytes
FROM (FROM samples WHERE metric = 'node_memory_MemAvailable_bytes') available
LEFT JOIN (FROM samples WHERE metric = 'node_memory_MemTotal_bytes') total
    USING (host, labels, scraped_at)
