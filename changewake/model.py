"""Constants for the source shop database and its CDC consumers."""

from decimal import Decimal

# The three CDC approaches, as they appear in the `approach` column.
WAL_APPROACH = "wal2json"
TOPIC_APPROACH = "debezium"
QUERY_APPROACH = "drasi"
APPROACHES = (WAL_APPROACH, TOPIC_APPROACH, QUERY_APPROACH)

# Benchmark stages, in order of increasing load.
STAGES = ("warm-up", "baseline", "stress", "max")

# The prefix that each consumer writes to an observation's `notes`.
WAL_CONSUMER_NOTES = "custom logical consumer"
TOPIC_CONSUMER_NOTES = "debezium kafka consumer"
UNFILTERED_NOTES = "drasi sink webhook"
FILTERED_NOTES = "drasi filtered"

# Captured tables, and the topics and endpoints that receive their change events.
ORDERS_TABLE = "public.orders"
CUSTOMERS_TABLE = "public.customers"
TOPIC_PREFIX = "dbserver1."
ORDERS_TOPIC = "dbserver1.public.orders"
EVENTS_ENDPOINT = "/events"
FILTERED_ENDPOINT = "/filtered-events"

# Columns of the captured tables (excluding `id`), and the values their check constraints allow.
ORDER_FIELDS = (
    "customer_id",
    "amount",
    "currency",
    "status",
    "created_at",
    "updated_at",
)
CUSTOMER_FIELDS = (
    "external_customer_id",
    "email",
    "full_name",
    "tier",
    "created_at",
    "updated_at",
)
ORDER_STATUSES = ("NEW", "PAID", "SHIPPED", "CANCELLED")
CUSTOMER_TIERS = ("STANDARD", "PREMIUM", "VIP")
DEFAULT_CURRENCY = "USD"
DEFAULT_TIER = "STANDARD"

# The continuous query that filters for high-value orders.
HIGH_VALUE_QUERY = "high-value-orders"
HIGH_VALUE_AMOUNT = Decimal(500)
HIGH_VALUE_STATUSES = ("PAID", "SHIPPED")

# Maximum WAL size that the source database retains per replication slot.
RETENTION_CAP_BYTES = 2 * 1024**3

# Sentinel log position for snapshot rows, so that they sort before every change event.
SNAPSHOT_SEQ = -(2**63)

# Width of the time windows in throughput and latency charts.
WINDOW_SECONDS = 5
