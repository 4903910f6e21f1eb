"""Source database health monitoring: scraped metrics and replication slots."""
