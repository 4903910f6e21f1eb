"""Reports on stored observations and raw feeds: latency, throughput and completeness."""
