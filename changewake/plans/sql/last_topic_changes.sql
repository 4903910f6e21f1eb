SELECT *
FROM {{topic_order_changes}}
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY lsn DESC, received_at DESC, partition_no DESC, record_offset DESC) = 1
