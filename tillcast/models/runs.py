"""Exponential smoothing as a parallel scan, so that no series has to fit into one task.

The smoothing recurrence is linear in its initial level. A *run* of consecutive observations can
therefore be smoothed independently, initialized with its own first value, and corrected later.
If the true incoming level is ``gap`` below that first value, and ``b = 1 - alpha``, then the run's
t-th error (zero-based) increases by ``gap * b**t`` and

    level' = incoming * b**n + rise                             where rise is the level when starting from 0
    sse'   = sse + 2 * gap * cross + gap**2 * sum(b**(2t))      where cross = sum(error_t * b**t)

Six state values per alpha therefore summarize a run of any length, and adjacent runs can be merged exactly.
Levels are always computed as sums of non-negative terms to avoid catastrophic cancellation on very large values.
Spark partitions the sorted history into equal slices regardless of machine boundaries, each task reduces its
slice to one run per machine, and only those runs are shuffled and merged.

A run table has the series keys, ``slice`` (which orders a series' runs), the last ``dt``, the length ``n``,
and the arrays in ``STATE_COLUMNS``. Each array holds one entry per measure and alpha, in measure-major order.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import DAY, ATM_ID, SEQ
from tillcast.operators.skew import fits_broadcast, sort_into_slices
from tillcast.operators.standardize import existing_columns
from tillcast.session import checkpoint_dataframe, get_parallelism

STATE_COLUMNS = ("alpha", "first", "level", "rise", "sse", "cross")
RUN_COLUMNS = ("slice", DAY, "n", *STATE_COLUMNS)

# Each task smooths many short chunks at once, which keeps the NumPy vectors wide and the Python loop short.
_CHUNK_LENGTH = 64

_Runs = dict[str, np.ndarray]


def _extend_schema(df: DataFrame, **extra_fields: str) -> str:
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*df.dtypes, *extra_fields.items()]
    )


def _position_in_series(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based position within its series, for a batch sorted by ``keys``."""
    is_series_start = np.zeros(batch.num_rows, dtype=bool)
    for key in keys:
        is_series_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    row_idx = np.arange(batch.num_rows)
    return row_idx - np.maximum.accumulate(np.where(is_series_start, row_idx, 0))


def _to_batch(run_keys: pa.RecordBatch, runs: _Runs) -> pa.RecordBatch:
    n_runs, width = runs["alpha"].shape
    offsets = np.arange(n_runs + 1, dtype=np.int32) * width
    state_arrays = [
        pa.ListArray.from_arrays(offsets, runs[name].ravel()) for name in STATE_COLUMNS
    ]
    names = [*run_keys.schema.names, "n", *STATE_COLUMNS]
    return pa.RecordBatch.from_arrays(
        [*run_keys.columns, pa.array(runs["n"].ravel()), *state_arrays], names
    )


def _from_batch(batch: pa.RecordBatch) -> _Runs:
    arrays = {
        "n": batch["n"],
        **{name: batch[name].flatten() for name in STATE_COLUMNS},
    }
    return {
        name: np.array(array).reshape(batch.num_rows, -1)
        for name, array in arrays.items()
    }


def _smooth_chunks(
    batch: pa.RecordBatch,
    keys: Sequence[str],
    measures: Sequence[str],
    alphas: np.ndarray,
    around: Sequence[str],
) -> pa.RecordBatch:
    """Split a batch of observations into short chunks and smooth each into a run."""
    starts = np.flatnonzero(_position_in_series(batch, keys) % _CHUNK_LENGTH == 0)
    ends = np.append(starts[1:], batch.num_rows) - 1
    values = np.column_stack([batch[name] for name in measures])[:, :, None]

    alpha = np.zeros((len(starts), len(measures), 1)) + alphas
    for measure_idx, name in enumerate(around):
        alpha[:, measure_idx] += batch[name].to_numpy()[starts, None]
    first = values[starts] + np.zeros_like(alpha)
    level, rise, sse, cross = (
        first.copy(),
        first * alpha,
        np.zeros_like(alpha),
        np.zeros_like(alpha),
    )
    decay = 1 - alpha
    cumulative_decay = np.ones_like(alpha)
    for step in range(1, (ends - starts).max() + 1):
        value = values[np.minimum(starts + step, ends)]
        is_active = (starts + step <= ends)[:, None, None]
        error = np.where(is_active, value - level, 0)
        cumulative_decay *= decay
        sse += error * error
        cross += error * cumulative_decay
        # Skip the update when the value equals the level, so a constant series accumulates no rounding error.
        level = np.where(error != 0, alpha * value + decay * level, level)
        rise = np.where(is_active, alpha * value + decay * rise, rise)

    runs = {
        name: state.reshape(len(starts), -1)
        for name, state in zip(STATE_COLUMNS, (alpha, first, level, rise, sse, cross))
    }
    return _to_batch(
        batch.select([*keys, "slice", DAY]).take(ends), {"n": ends - starts + 1, **runs}
    )


def _merge_run_pairs(earlier: _Runs, later: _Runs) -> _Runs:
    decay = 1 - earlier["alpha"]
    gap = later["first"] - earlier["level"]
    cumulative_decay = decay ** later["n"]
    squared_decay_sum = np.where(
        decay < 1, (1 - cumulative_decay**2) / (1 - decay**2), later["n"]
    )
    return {
        "n": earlier["n"] + later["n"],
        "level": np.where(
            gap != 0,
            earlier["level"] * cumulative_decay + later["rise"],
            later["level"],
        ),
        "rise": earlier["rise"] * cumulative_decay + later["rise"],
        "sse": earlier["sse"]
        + later["sse"]
        + gap * (2 * later["cross"] + gap * squared_decay_sum),
        "cross": earlier["cross"]
        + decay ** earlier["n"] * (later["cross"] + gap * squared_decay_sum),
    }


def _merge_within_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Merge adjacent runs pairwise until one run per series remains."""
    runs, position = _from_batch(batch), _position_in_series(batch, keys)
    run_keys = batch.select([*keys, "slice", DAY]).filter(
        np.append(position[1:] == 0, True)
    )
    while position.any():
        is_later = position % 2 == 1
        later_idx = np.flatnonzero(is_later)
        pairs = [
            {name: array[row_idx] for name, array in runs.items()}
            for row_idx in (later_idx - 1, later_idx)
        ]
        for name, merged in _merge_run_pairs(*pairs).items():
            runs[name][later_idx - 1] = merged
        runs, position = {
            name: array[~is_later] for name, array in runs.items()
        }, position[~is_later] // 2
    return _to_batch(run_keys, runs)


def _merge_within_partition(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's sorted runs into one per series, buffering only the run that may continue in the next batch."""
    pending = None
    with np.errstate(all="ignore"):
        for batch in batches:
            runs = (
                batch
                if pending is None
                else pa.concat_batches([pending, batch.cast(pending.schema)])
            )
            merged = _merge_within_batch(runs, keys)
            pending = merged[-1:]
            yield merged[:-1]
    if pending is not None:
        yield pending


def materialize_sorted_history(history: DataFrame) -> DataFrame:
    """Sort and checkpoint a history, so that jobs making several passes parse and sort it only once.

    Functions in this module assume that a DataFrame with a ``slice`` column is already sorted. The result can
    safely be filtered, projected, and joined with ``join_slices``.
    """
    return checkpoint_dataframe(_ensure_sorted_slices(history, [ATM_ID]))


def _ensure_sorted_slices(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        history
        if "slice" in history.columns
        else sort_into_slices(history, [*keys, *existing_columns(history, (DAY, SEQ))])
    )


def join_slices(slices: DataFrame, machines: DataFrame) -> DataFrame:
    """Inner join a table with one row per machine, preserving each slice's partitioning and sort order.

    If the table is too large to broadcast, each machine's row is replicated for each of its slices, so a hot key
    stays spread across partitions.
    """
    machines = checkpoint_dataframe(machines)
    if fits_broadcast(machines):
        return slices.join(F.broadcast(machines), ATM_ID)
    replicated = slices.select(ATM_ID, "slice").distinct().join(machines, ATM_ID)
    joined = slices.join(replicated, [ATM_ID, "slice"]).repartitionById(
        get_parallelism(slices.sparkSession), "slice"
    )
    return joined.sortWithinPartitions(ATM_ID, DAY, SEQ)


def smooth_runs(
    history: DataFrame,
    measures: Sequence[str],
    alphas: Sequence[float],
    keys: Sequence[str] = (ATM_ID,),
    around: Sequence[str] = (),
) -> DataFrame:
    """Smooth the non-null ``measures`` with every alpha, returning one run per series and slice.

    ``around`` optionally names one column per measure holding a per-series base alpha; ``alphas`` are then
    offsets from it.
    """
    observations = _ensure_sorted_slices(history, keys).select(
        *keys, "slice", DAY, *measures, *around
    )
    schema = _extend_schema(
        observations.select(*keys, "slice", DAY),
        n="bigint",
        **dict.fromkeys(STATE_COLUMNS, "array<double>"),
    )
    alpha_grid = np.asarray(alphas, dtype=float)

    def smooth_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_within_partition(
            (
                _smooth_chunks(batch, keys, measures, alpha_grid, around)
                for batch in batches
            ),
            keys,
        )

    return observations.mapInArrow(smooth_slice, schema)


def merge_runs(runs: DataFrame, keys: Sequence[str] = (ATM_ID,)) -> DataFrame:
    """Merge each series' runs into one, in order of ``slice`` and day."""
    ordered = (
        runs.select(*keys, *RUN_COLUMNS)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "slice", DAY)
    )
    return ordered.mapInArrow(
        lambda batches: _merge_within_partition(batches, keys), _extend_schema(ordered)
    )


def _scan_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``level = keep * level + add`` as a prefix scan over each machine's rows, starting from its first ``seed``.

    Adds ``before`` (the level before the row), ``weight`` (the seed's remaining weight in that level), ``rise``
    (the preceding rows' contribution to it) and ``opens`` (whether this is the machine's first row in the partition).
    """
    last_id, last_state = None, None
    for batch in batches:
        decay, increment, seed = (
            batch[name].to_numpy() for name in ("keep", "add", "seed")
        )
        is_series_start = _position_in_series(batch, [ATM_ID]) == 0
        multiplier, prev_increment = (
            np.where(is_series_start, 0.0, np.roll(column, 1))
            for column in (decay, increment)
        )
        state = np.stack(
            [
                np.where(is_series_start, seed, prev_increment),
                is_series_start.astype(float),
                prev_increment,
            ]
        )
        if batch[ATM_ID][0].as_py() == last_id:
            state[:, 0], is_series_start[0] = last_state, False
        # Invariant: a row's final state is its partial state plus ``multiplier`` times the final state ``stride`` rows back.
        for stride in 2 ** np.arange((batch.num_rows - 1).bit_length()):
            state[:, stride:] += multiplier[stride:] * state[:, :-stride]
            multiplier[stride:] = multiplier[stride:] * multiplier[:-stride]
        last_id = batch[ATM_ID][-1].as_py()
        last_state = decay[-1] * state[:, -1] + (increment[-1], 0, increment[-1])
        names = [*batch.schema.names, "before", "weight", "rise", "opens"]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *state, is_series_start], names
        )


def _with_levels(steps: DataFrame) -> DataFrame:
    extra_fields = dict(
        before="double", weight="double", rise="double", opens="boolean"
    )
    return steps.mapInArrow(_scan_levels, _extend_schema(steps, **extra_fields))


def one_step_forecasts(history: DataFrame, measure: str) -> DataFrame:
    """Add ``forecast``, the machine's level just before each row, smoothed using the ``alpha`` column.

    The forecast is null on a machine's first row. Slices are smoothed independently, then a second, much smaller
    scan over their final states computes the true incoming level of each slice.
    """
    value, alpha = F.col(measure), F.col("alpha")
    steps = _ensure_sorted_slices(history, [ATM_ID]).withColumns(
        {"keep": 1 - alpha, "add": alpha * value, "seed": value}
    )
    # Checkpoint so that the corrections below are joined to exactly the slices they were computed from.
    local_levels = checkpoint_dataframe(
        _with_levels(steps)
        .drop("keep", "add", "seed")
        .withColumn("row", F.monotonically_increasing_id())
    )

    slice_states = local_levels.groupBy(ATM_ID, "slice").agg(
        F.min_by(value, "row").alias("seed"),
        F.max_by((1 - alpha) * F.col("weight"), "row").alias("keep"),
        F.max_by((1 - alpha) * F.col("rise") + alpha * value, "row").alias("add"),
    )
    corrections = (
        _with_levels(
            slice_states.repartition(ATM_ID).sortWithinPartitions(ATM_ID, "slice")
        )
        .filter(~F.col("opens"))
        .select(ATM_ID, "slice", F.col("before").alias("incoming"))
    )
    # Only a slice's first machine can continue from an earlier slice, so the broadcast has at most one row per slice.
    corrected = local_levels.join(F.broadcast(corrections), [ATM_ID, "slice"], "left")
    forecast = F.coalesce(
        F.col("rise") + F.col("incoming") * F.col("weight"),
        F.when(~F.col("opens"), F.col("before")),
    )
    return corrected.select(*history.columns, forecast.alias("forecast"))
