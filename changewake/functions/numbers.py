"""Numeric column expressions that match the source database's formats and encodings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units in powers of 1024; switch to the next unit when the value reaches 10 * 1024.
_SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
_UNIT_LIMIT = 10 * 1024


def round_latency(latency: Column | str) -> Column:
    """Round half away from zero to two decimals, rounding to six first so float error cannot affect ties."""
    return F.round(F.round(latency, 6), 2)


def log_position(text: Column | str) -> Column:
    """Convert a log sequence number (LSN) in hexadecimal `X/Y` format to a byte offset."""
    high = F.conv(F.substring_index(text, "/", 1), 16, 10).cast("bigint")
    low = F.conv(F.substring_index(text, "/", -1), 16, 10).cast("bigint")
    return F.shiftleft(high, 32) + low


def bytes_between(start_lsn: Column | str, end_lsn: Column | str) -> Column:
    """Return the number of WAL bytes between two `X/Y` LSNs."""
    return log_position(end_lsn) - log_position(start_lsn)


def readable_size(size: Column) -> Column:
    """Format a byte count as a human-readable string, such as `10239 bytes` or `10 kB`."""
    magnitude = F.abs(size)
    sign = F.when(size < 0, "-").otherwise("")
    candidates = []
    for exponent, unit in enumerate(_SIZE_UNITS):
        # Convert to half units first to round half up without overflowing near 2**63.
        scaled = (
            F.shiftright(F.shiftright(magnitude, 10 * exponent - 1) + 1, 1)
            if exponent
            else magnitude
        )
        text = F.concat(sign, scaled.cast("string"), F.lit(f" {unit}"))
        candidates.append(F.when(scaled < _UNIT_LIMIT, text))
    return F.coalesce(*candidates)


def amount_from_base64(text: Column) -> Column:
    """Decode an amount from base64 cents (big-endian two's complement); return null if invalid."""
    hex_digits = F.hex(F.try_to_binary(text, F.lit("base64")))
    # Sign-extend, then truncate to the last eight bytes provided that only sign bytes are dropped.
    sign_bytes = F.when(hex_digits >= "8", "F" * 16).when(hex_digits != "", "0" * 16)
    int64_hex = F.regexp_extract(
        F.concat(sign_bytes, hex_digits), "^(?:0+(?=0)|F+(?=F))(.{16})$", 1
    )
    cents = F.conv(int64_hex, 16, -10).try_cast("decimal(12,0)")
    return (cents / 100).cast("decimal(12,2)")


def log_scale_bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in `value`. Buckets are about 3% wide.

    All finite doubles map to fewer than 46,000 buckets, which bounds the size of a histogram
    built on them.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 32)
