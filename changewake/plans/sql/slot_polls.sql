WITH halves AS (
    SELECT DISTINCT *,
           [string_split(text, '/') FOR text IN [
               current_lsn, restart_lsn, confirmed_flush_lsn,
               sender.sent_lsn, sender.write_lsn, sender.flush_lsn, sender.replay_lsn]] AS pairs
    FROM slot_snapshots)
SELECT *, [('0x' || pair[1])::BIGINT * 4294967296 + ('0x' || pair[2])::BIGINT FOR pair IN pairs]
              AS positions,
       positions[1] - positions[2] AS retained_bytes,
       taken_at = max(taken_at) OVER (PARTITION BY host) AS is_latest
FROM halves
