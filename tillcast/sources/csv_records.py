"""Split CSV files of any size into numbered records, with many tasks per file, even if fields contain newlines.

A task that starts in the middle of a file cannot know whether it is inside quotes. So the ending quote state of
each line is computed for both possible start states, and then accumulated per file split. A prefix scan over the
few splits of a file then resolves the actual start state of each one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.csv_text import has_unclosed_quote
from tillcast.operators.skew import broadcast_if_small
from tillcast.session import checkpoint_dataframe

# Whether a text segment ends inside quotes (1) or not (0), with one column per start state.
_QUOTE_START_STATES = ("from_outside", "from_inside")
_SPLIT_KEY = ["file", "split"]


def _accumulate_quote_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute each segment's cumulative quote state from the start of the window, for both start states.

    A segment preserves the state, flips it, or resets it to a fixed value, which makes earlier segments irrelevant.
    """
    outside, inside = map(F.col, _QUOTE_START_STATES)
    flips = F.col("flips")
    last_reset = F.last(
        F.when(outside == inside, outside + flips), ignorenulls=True
    ).over(window)
    return segments.withColumn(
        "flips", F.count_if(outside > inside).over(window)
    ).withColumns(
        {
            name: (F.coalesce(last_reset, F.lit(start)) + flips) % 2
            for start, name in enumerate(_QUOTE_START_STATES)
        }
    )


def _select_by_quote_state(state: Column, prefix: str = "") -> Column:
    return F.when(state == 0, F.col(prefix + _QUOTE_START_STATES[0])).otherwise(
        F.col(prefix + _QUOTE_START_STATES[1])
    )


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return (``file``, ``record_no``, ``text``) for every CSV record. The header is record 0.

    ``file`` holds the path, size and modification time. Byte-order marks and empty lines between records are ignored.
    """
    text = F.col("value")
    split = F.col("_metadata.file_block_start")
    lines = spark.read.text(paths, lineSep="\n").select(
        F.struct(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ).alias("file"),
        split.alias("split"),
        F.monotonically_increasing_id().alias("line"),
        text.alias("text"),
        has_unclosed_quote(text).cast("int").alias(_QUOTE_START_STATES[0]),
        (~text.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), text)))
        .cast("int")
        .alias(_QUOTE_START_STATES[1]),
    )
    is_non_empty = ~F.col("text").isin("", "\r")
    split_window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_counts = {
        f"ends_{name}": F.count_if(is_non_empty & (F.col(name) == 0)).over(split_window)
        for name in _QUOTE_START_STATES
    }
    lines = checkpoint_dataframe(
        _accumulate_quote_states(lines, split_window).withColumns(end_counts)
    )

    split_aggs = [
        *(F.max_by(name, "line").alias(name) for name in _QUOTE_START_STATES),
        *(F.max(name).alias(name) for name in end_counts),
    ]
    file_window = Window.partitionBy("file").orderBy("split")
    start_state = F.col("entered")
    splits = (
        _accumulate_quote_states(
            lines.groupBy(*_SPLIT_KEY).agg(*split_aggs), file_window
        )
        .withColumn(
            "entered", F.lag(_QUOTE_START_STATES[0], default=0).over(file_window)
        )
        .withColumn("ends", _select_by_quote_state(start_state, "ends_"))
        .select(
            *_SPLIT_KEY,
            start_state,
            (F.sum("ends").over(file_window) - F.col("ends")).alias("ends_before"),
        )
    )

    ends_in_quotes = _select_by_quote_state(start_state) == 1
    record_no = (
        F.col("ends_before")
        + _select_by_quote_state(start_state, "ends_")
        - (~ends_in_quotes).cast("int")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "line", "text"))).text, "\n"
    )
    return (
        lines.join(broadcast_if_small(checkpoint_dataframe(splits)), _SPLIT_KEY)
        .filter(is_non_empty | ends_in_quotes)
        .groupBy("file", record_no.alias("record_no"))
        .agg(F.regexp_replace(record_text, r"\r\z", "").alias("text"))
    )
