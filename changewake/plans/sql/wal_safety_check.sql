SELECT host, slot_name, plugin, slot_type, active, restart_lsn, confirmed_flush_lsn, retained_bytes,
       [round(retained_bytes / 1024 ** step)::BIGINT || ' '
            || ['bytes', 'kB', 'MB', 'GB', 'TB', 'PB'][step + 1]
        FOR step IN range(6) IF abs(round(retained_bytes / 1024 ** step)) < 10240][1]
            AS retained_wal,
       coalesce(retained_bytes > 2147483648, false) AS over_cap, over_cap OR NOT active AS at_risk
FROM {{slot_polls}}
WHERE is_latest
