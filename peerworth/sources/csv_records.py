"""Split CSV files into records in parallel, allowing for line breaks inside quoted fields.

Whether a line break ends a record depends on all preceding text. Each line is therefore treated as a state
transition from its starting quote state (inside or outside quotes) to its ending state. A prefix scan composes
the transitions within each file block and then across blocks, so no task has to read a file from the start.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from peerworth.functions.csv_fields import ends_inside_quotes
from peerworth.operators.frames import (
    broadcast_if_small,
    union_all,
    with_group_aggregates,
)
from peerworth.operators.ordered import with_running_values
from peerworth.scratch import materialize

# A line's position: file path, block start offset, and an ID that increases monotonically within the block.
POSITION_COLUMNS = ("_file", "_block", "_row")

# An unclosed quote can extend a record to the end of the file, so larger records are treated as malformed.
MAX_RECORD_BYTES = 2**26


def with_line_positions(text: DataFrame) -> DataFrame:
    """Select ``content`` and the position columns from a text file scan. Materialize the result before reusing it."""
    position = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return text.select(
        col("value").alias("content"),
        *(value.alias(name) for name, value in zip(POSITION_COLUMNS, position)),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Merge materialized lines into records, each with the position of its first line.

    All other columns must be constant within a file. An oversized record is truncated to its first line,
    whose unclosed quote marks it as malformed.
    """
    content = col("content")
    opens_quote = ends_inside_quotes(content)
    multiline_files = broadcast_if_small(
        materialize(lines.filter(opens_quote).select("_file").distinct())
    )
    if multiline_files.isEmpty():
        return lines
    single_line_records, lines = (
        lines.join(multiline_files, "_file", how) for how in ("left_anti", "left_semi")
    )
    stays_in_quotes = ~content.contains('"') | ends_inside_quotes(
        concat(lit('"'), content)
    )
    line_states = materialize(
        _with_cumulative_state(
            lines.withColumns({"_if_out": opens_quote, "_if_in": stays_in_quotes}),
            POSITION_COLUMNS,
        )
    )
    block_transitions = line_states.groupBy(*POSITION_COLUMNS[:2]).agg(
        *(max_by(name, "_row").alias(name) for name in ("_if_out", "_if_in"))
    )
    block_start_states = _with_cumulative_state(
        block_transitions, POSITION_COLUMNS[:2]
    ).select(*POSITION_COLUMNS[:2], col("_before_if_out").alias("_block_in"))
    flagged_lines = with_group_aggregates(
        line_states, block_start_states, POSITION_COLUMNS[:2]
    ).select(
        *lines.columns,
        expr("if(_block_in, _before_if_in, _before_if_out) AS _continues"),
        expr("if(_block_in, _if_in, _if_out) AS _goes_on"),
    )
    is_fragment = col("_continues") | col("_goes_on")
    multiline_records = materialize(
        _concat_fragments(flagged_lines.filter(is_fragment), lines.columns)
    )
    return union_all(
        [
            single_line_records,
            flagged_lines.filter(~is_fragment).select(*lines.columns),
            multiline_records,
        ]
    )


def _with_cumulative_state(transitions: DataFrame, place: Sequence[str]) -> DataFrame:
    """Compose the transitions in each group cumulatively, giving the quote state after and before each row.

    A transition preserves, toggles or sets the state, so the current state is the last value set,
    inverted once for each toggle since then.
    """
    window = Window.partitionBy(*place[:-1]).orderBy(place[-1])
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_out, if_in, is_odd = map(col, ("_if_out", "_if_in", "_is_odd"))
    last_set_state = last(
        when(if_out == if_in, if_out != is_odd), ignorenulls=True
    ).over(running_window)
    initial_states = {"_if_out": False, "_if_in": True}
    return (
        transitions.withColumn(
            "_is_odd", count_if(if_out & ~if_in).over(running_window) % 2 == 1
        )
        .withColumns(
            {
                name: coalesce(last_set_state, lit(state)) != is_odd
                for name, state in initial_states.items()
            }
        )
        .withColumns(
            {
                f"_before{name}": lag(name, default=state).over(window)
                for name, state in initial_states.items()
            }
        )
    )


def _concat_fragments(fragments: DataFrame, columns: list[str]) -> DataFrame:
    line_position = struct(*POSITION_COLUMNS[1:])
    record_key = [
        *(name for name in columns if name not in ("content", *POSITION_COLUMNS[1:])),
        "_start",
    ]
    fragments = with_running_values(
        fragments,
        POSITION_COLUMNS[:1],
        POSITION_COLUMNS[1:],
        latest={"_start": when(~col("_continues"), line_position)},
    )
    record_sizes = fragments.groupBy(*record_key).agg(
        F.sum(octet_length("content") + 1).alias("_bytes")
    )
    flagged_fragments = with_group_aggregates(
        fragments, record_sizes.filter(col("_bytes") > MAX_RECORD_BYTES), record_key
    )
    sorted_lines = sort_array(collect_list(struct(line_position, "content")))["content"]
    grouped = flagged_fragments.filter("_bytes IS NULL OR NOT _continues").groupBy(
        *record_key
    )
    return (
        grouped.agg(array_join(sorted_lines, "\n").alias("content"))
        .select("*", "_start.*")
        .select(*columns)
    )
