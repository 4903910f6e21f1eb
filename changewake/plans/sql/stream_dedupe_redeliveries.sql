SELECT * FROM wal_transactions QUALIFY received_at = min(received_at) OVER (PARTITION BY lsn)
