"""String column expressions for observation notes, operation codes and metric labels."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewake.model import FILTERED_NOTES

_TAG_PATTERN = r"\[([^\[\]]+)\]"
_QUERY_TAG_PATTERN = rf"^{FILTERED_NOTES} {_TAG_PATTERN}"
# A label value ends at the next unescaped quote.
_LABEL_VALUE_PATTERN = r'[^"]*(?:(?<=\\)"[^"]*)*'

# Operation codes used across the CDC approaches; `r` is a snapshot read.
_OPERATION_CODES = {"insert": "c|r|insert", "update": "u|update", "delete": "d|delete"}


def append_tag(notes: Column | str, tag: Column) -> Column:
    """Append ` [tag]` to `notes` unless the tag is null or empty."""
    suffix = F.when(tag != "", F.concat(F.lit(" ["), tag, F.lit("]"))).otherwise("")
    return F.concat(F.lit(notes), suffix)


def is_filtered() -> Column:
    """Return whether reports count an observation as filtered, or null if `notes` is null."""
    return F.col("notes").contains("filtered")


def is_query_match() -> Column:
    """Return whether an observation is a query match rather than a plain CDC event. Never null."""
    return F.coalesce(F.col("notes").startswith(FILTERED_NOTES), F.lit(False))


def is_delete() -> Column:
    """Return whether an observation is a delete event, which has no order id. Never null."""
    return F.coalesce(F.col("operation").isin("delete", "d"), F.lit(False))


def display_label() -> Column:
    """Return the chart series label: the approach, suffixed with `-filtered` for filtered rows."""
    return F.concat("approach", F.when(is_filtered(), "-filtered").otherwise(""))


def extract_query_tag(notes: Column | str) -> Column:
    """Extract the query tag from a query match's notes, or null if absent."""
    return F.nullif(F.regexp_extract(notes, _QUERY_TAG_PATTERN, 1), F.lit(""))


def extract_run_label(notes: Column | str) -> Column:
    """Extract the trailing run label from the notes, or null if absent. Query tags are ignored."""
    stripped_notes = F.regexp_replace(notes, _QUERY_TAG_PATTERN, "")
    return F.nullif(
        F.regexp_extract(stripped_notes, _TAG_PATTERN + r"\z", 1), F.lit("")
    )


def normalized_operation(code: Column) -> Column:
    """Map a CDC operation code to `insert`, `update`, `delete` or `unknown`, ignoring ASCII case."""
    candidates = [
        F.when(code.rlike(rf"(?i)^({pattern})\z"), operation)
        for operation, pattern in _OPERATION_CODES.items()
    ]
    return F.coalesce(*candidates, F.lit("unknown"))


def extract_metric_label(name: str) -> Column:
    """Extract a value from a sample's `labels` string (`name="value",...`), or null if absent."""
    pattern = rf'^(?:[^=]*="{_LABEL_VALUE_PATTERN}",)*?{re.escape(name)}="({_LABEL_VALUE_PATTERN})"(?:,|\z)'
    value = F.get(F.regexp_extract_all("labels", F.lit(pattern), 1), 0)
    return F.when(F.col("labels").contains(f'{name}="'), value)


def line_count(text: Column) -> Column:
    """Count lines ending in LF, CRLF or CR, plus any unterminated last line; 0 for null or empty text."""
    newline_count = F.regexp_count(text, F.lit(r"\r\n?|\n"))
    is_unterminated = ~((text == "") | text.endswith("\n") | text.endswith("\r"))
    return F.coalesce(newline_count + is_unterminated.cast("int"), F.lit(0))
