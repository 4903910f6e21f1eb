"""Decode the binary feed of PostgreSQL logical replication messages.

A frame's first byte is its message type. `B` begins a transaction and holds its commit timestamp,
`R` defines a relation's table and column names, and `I`, `U` and `D` hold tuples of a relation.
Decoding a row frame therefore requires the latest `B` and `R` frames of its session. Frames are
first parsed independently in parallel, then ordered scans forward-fill that context.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.operators.folds import previous_non_null
from changewake.operators.latest import last_per_key
from changewake.operators.skew import HotKeySplit
from changewake.sources.messages import prevent_inlining

# A session's context consists of its latest B frame, the latest R frame per relation, and its
# high-water mark (the last frame read), which is stored under this synthetic kind.
_PROGRESS_KIND = "*"
CONTEXT_KEYS = ("session_id", "kind", "relation")
CONTEXT_SCHEMA = (
    "session_id bigint, kind string, relation bigint, frame_id bigint, commit_ts timestamp, "
    "layout struct<schema_name string, table_name string, column_names array<string>>"
)

# Protocol timestamps are microseconds since 2000-01-01 UTC.
_PROTOCOL_EPOCH_MICROS = 946_684_800_000_000
_BEGIN_FRAME_BYTES = 21
# A text field starts with the byte `t` followed by a four-byte length.
_TEXT_HEADER_BYTES = 5
# Matches an R frame decoded as one character per byte. Groups: schema, table, column count, columns.
_RELATION_PATTERN = r"(?s)^R.{4}([^\x00]*)\x00([^\x00]*)\x00.(..)(.*)"
_RELATION_COLUMN_PATTERN = r"(?s)\G.([^\x00]*)\x00.{8}"


def _unsigned_int_sql(bytes_sql: str) -> str:
    return f"bigint(conv(hex({bytes_sql}), 16, 10))"


def _char_at_sql(offset: str | int) -> str:
    return f"string(substring(frame, {offset}, 1))"


def _tuple_field_offsets(offset: str) -> Column:
    """Return the field boundary offsets of the tuple starting at byte `offset`, in reverse order.

    If the tuple is truncated or malformed, the first element points past the end of the frame.
    """
    field_count = f"int(least({_unsigned_int_sql(f'substring(frame, {offset}, 2)')}, frame_bytes))"
    field_width = f"""CASE {_char_at_sql("bounds[0]")}
        WHEN 't' THEN {_TEXT_HEADER_BYTES} + {_unsigned_int_sql("substring(frame, bounds[0] + 1, 4)")}
        WHEN 'n' THEN 1 WHEN 'u' THEN 1 END"""
    field_offsets = f"""aggregate(array_repeat(0, {field_count}), array({offset} + 2),
        (bounds, _) -> array(int(least(bounds[0] + {field_width}, frame_bytes + 2))) || bounds)"""
    return prevent_inlining(F.expr(f"if({offset} IS NULL, NULL, {field_offsets})"))


def _parse_relation_layout() -> Column:
    """Parse the schema, table and column names of an R frame, or return null if it is truncated."""

    def extract_group(index: int) -> str:
        return f"regexp_extract(decode(frame, 'ISO-8859-1'), r'{_RELATION_PATTERN}', {index})"

    def to_bytes(text_sql: str) -> str:
        return f"encode({text_sql}, 'ISO-8859-1')"

    column_count = f"int({_unsigned_int_sql(to_bytes(extract_group(3)))})"
    column_names = (
        f"regexp_extract_all({extract_group(4)}, r'{_RELATION_COLUMN_PATTERN}', 1)"
    )
    return F.expr(
        f"""if(kind = 'R', if(size({column_names}) >= {column_count}, named_struct(
        'schema_name', string({to_bytes(extract_group(1))}),
        'table_name', string({to_bytes(extract_group(2))}),
        'column_names', transform(slice({column_names}, 1, {column_count}), name -> string({to_bytes("name")}))
    ), NULL), NULL)"""
    )


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each B, R, I, U and D frame independently, without session context.

    Adds `kind`, `relation`, `frame_bytes` and, depending on the kind, `commit_ts`, `layout` or
    `bounds` (the new tuple's field offsets). Empty and truncated frames are flagged in `problem`.
    """
    has_old_tuple = f"kind = 'D' OR kind = 'U' AND {_char_at_sql(6)} IN ('O', 'K')"
    new_marker_offset = "if(old IS NULL, 6, old[0])"
    has_new_tuple = f"kind IN ('I', 'U') AND {_char_at_sql(new_marker_offset)} = 'N'"
    is_complete = f"""CASE kind WHEN 'B' THEN frame_bytes >= {_BEGIN_FRAME_BYTES}
        WHEN 'R' THEN layout IS NOT NULL
        WHEN 'D' THEN old[0] <= frame_bytes + 1
        ELSE bounds[0] <= frame_bytes + 1 END"""
    commit_micros = "bigint(conv(hex(substring(frame, 10, 8)), 16, -10))"
    commit_ts = f"timestamp_micros(try_add({commit_micros}, {_PROTOCOL_EPOCH_MICROS}))"
    return (
        frames.selectExpr(
            "*", f"{_char_at_sql(1)} AS kind", "length(frame) AS frame_bytes"
        )
        .filter("kind IN ('B', 'R', 'I', 'U', 'D', '')")
        .withColumn("old_at", F.expr(f"if({has_old_tuple}, 7, NULL)"))
        .withColumn("old", _tuple_field_offsets("old_at"))
        .withColumn(
            "new_at", F.expr(f"if({has_new_tuple}, {new_marker_offset} + 1, NULL)")
        )
        .withColumn("bounds", _tuple_field_offsets("new_at"))
        .withColumn("layout", _parse_relation_layout())
        .selectExpr(
            *frames.columns,
            "kind",
            "frame_bytes",
            f"if(kind = 'B', -1, {_unsigned_int_sql('substring(frame, 2, 4)')}) AS relation",
            f"if(kind = 'B', {commit_ts}, NULL) AS commit_ts",
            "layout",
            "bounds",
            f"CASE WHEN {is_complete} THEN NULL WHEN kind = '' THEN 'empty' ELSE 'cut' END AS problem",
        )
    )


def get_latest_context(parsed: DataFrame) -> DataFrame:
    """Return the session context needed to decode later frames, as `CONTEXT_SCHEMA` rows."""
    context_keys_sql = (
        f"stack(2, kind, relation, '{_PROGRESS_KIND}', -1L) AS (kind, relation)"
    )
    candidates = parsed.filter("problem IS NULL").selectExpr(
        "session_id", context_keys_sql, "frame_id", "commit_ts", "layout"
    )
    context = candidates.filter(f"kind IN ('B', 'R', '{_PROGRESS_KIND}')")
    return last_per_key(context, CONTEXT_KEYS, ["frame_id"])


def resolve_write_frames(
    parsed: DataFrame, context: DataFrame | None = None, frame_count: int | None = None
) -> DataFrame:
    """Return I and U frames with `commit_ts` and `layout` forward-filled from B and R frames.

    `context` holds the state from earlier batches, and `frame_count` is the size of this batch.
    Unresolvable frames have a null layout and a `problem`: `unknown_relation` if no R frame defined
    the relation, or `late` if a later frame of the session was already processed. Late B and R
    frames are returned too. Large sessions are split across tasks to mitigate skew.
    """
    frames = parsed.filter("problem IS NULL AND kind != 'D'")
    session_split = HotKeySplit.measure(frames, ["session_id"], "frame_id", frame_count)
    if context is not None:
        is_progress = F.col("kind") == _PROGRESS_KIND
        high_water_marks = context.filter(is_progress).selectExpr(
            "session_id", "frame_id AS read_up_to"
        )
        with_context = frames.unionByName(
            context.filter(~is_progress), allowMissingColumns=True
        )
        late_reason = F.expr(
            "if(frame IS NOT NULL AND frame_id <= read_up_to, 'late', NULL)"
        )
        frames = session_split.join(with_context, high_water_marks, "left").withColumn(
            "problem", late_reason
        )
    with_commit_ts = session_split.scan(
        frames, commit_ts=previous_non_null("commit_ts")
    )
    with_commit_ts = with_commit_ts.filter("kind != 'B' OR problem IS NOT NULL")
    with_layout = session_split.scan(
        with_commit_ts, within=["relation"], layout=previous_non_null("layout")
    )
    return with_layout.filter("kind IN ('I', 'U') OR problem IS NOT NULL").withColumns(
        {
            "problem": F.expr(
                "coalesce(problem, if(layout IS NULL, 'unknown_relation', NULL))"
            ),
            "layout": F.expr("if(problem IS NULL, layout, NULL)"),
        }
    )


def with_row_values(frames: DataFrame, *column_names: str) -> DataFrame:
    """Extract the given columns from write frames as strings, using the last duplicate name."""
    pair_count = "least(size(layout.column_names), size(bounds) - 1)"
    frames = frames.selectExpr(
        "*",
        f"reverse(slice(layout.column_names, 1, {pair_count})) AS _names",
        f"size(bounds) - 1 - {pair_count} AS _unnamed",
    )
    positions = {
        name: F.expr(f"int(array_position(_names, '{name}'))") for name in column_names
    }

    def extract_text(position_col: str) -> Column:
        start = f"(bounds[_unnamed + {position_col}] + {_TEXT_HEADER_BYTES})"
        length = f"bounds[_unnamed + {position_col} - 1] - {start}"
        value = f"string(substring(frame, {start}, {length}))"
        return F.expr(f"if({position_col} > 0, if({length} >= 0, {value}, NULL), NULL)")

    with_values = frames.withColumns(positions).withColumns(
        {name: extract_text(name) for name in column_names}
    )
    return with_values.drop("_names", "_unnamed")
