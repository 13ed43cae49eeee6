"""User functions: scalar functions and aggregates callable from
DataFrames and from SQL.

Built-in expressions come first; Python runs only where a caller
supplies its own logic, and then over Arrow batches, never row by row.

* ``register_sql_upper``: a SQL function ``to_upper`` defined in SQL
  itself, so it stays inside the JVM.
* ``python_upper`` / ``register_python_upper``: a user's Python
  function (``str.upper``, full Unicode mapping) as an Arrow-batched UDF.
* ``algebraic_aggregate``: a user aggregate in initial / intermediate /
  final steps; partials are computed per task before the shuffle.
* ``chunked_aggregate``: a user aggregate fed a group as a stream of
  Arrow batches, keeping only its running state.
* ``register_bigint_max``: an exact 64-bit maximum callable from SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_sql_upper(spark: SparkSession, name: str = "to_upper") -> None:
    """``name(s STRING) RETURNS STRING`` as a SQL function over ``upper``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN upper(s)")


def _upper_batch(values: pa.Array) -> pa.Array:
    return pa.array([None if v is None else v.upper() for v in values.to_pylist()], type=pa.string())


python_upper = F.arrow_udf(_upper_batch, T.StringType())


def register_python_upper(spark: SparkSession, name: str = "py_upper"):
    """Register the Python upper-case function for SQL; returns the column function."""
    return spark.udf.register(name, python_upper)


# ---- aggregates ---------------------------------------------------------------


def key_runs(table: pa.Table, key: str) -> Iterator[tuple[object, pa.Table]]:
    """(key value, rows) for each distinct key of an Arrow table.

    The table is sorted by key once and cut at key changes, so the work is
    linear in the rows after the sort, whatever the number of keys.
    """
    if table.num_rows == 0:
        return
    ordered = table.take(pc.sort_indices(table, sort_keys=[(key, "ascending")], null_placement="at_end"))
    encoded = pc.run_end_encode(ordered.column(key).combine_chunks())
    ends = encoded.run_ends.to_pylist()
    values = encoded.values.to_pylist()
    start = 0
    for end, value in zip(ends, values):
        yield value, ordered.slice(start, end - start)
        start = end


def algebraic_aggregate(
    df: DataFrame,
    key: str,
    value: str,
    initial: Callable[[pa.Array], object],
    merge: Callable[[pa.Array], object],
    final: Callable[[object], object],
    partial_type: str,
    result_type: str,
    out: str,
) -> DataFrame:
    """A user aggregate in three steps.

    ``initial`` reduces one key's values within an Arrow batch to a
    partial; partials are produced per task before any shuffle, so a hot
    key sends one row per batch.  After grouping by key, ``merge``
    combines the partials and ``final`` turns the merged partial into the
    result.
    """
    key_type = df.schema[key].dataType.simpleString()

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch])
            keys_out, parts = [], []
            for k, rows in key_runs(table, key):
                keys_out.append(k)
                parts.append(initial(rows.column(value).combine_chunks()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys_out, table.schema.field(key).type), pa.array(parts, _arrow_type(partial_type))],
                names=[key, "_partial"],
            )

    def combine(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partials arrive in batches; each batch is merged on arrival, so a
        # hot key holds one merged value per batch, never all its partials.
        merged, key_field = [], None
        for batch in batches:
            key_field = batch.schema.field(key)
            merged.append(merge(batch.column("_partial")))
        total = merge(pa.array(merged, _arrow_type(partial_type)))
        k = keys[0].as_py() if isinstance(keys[0], pa.Scalar) else keys[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k], key_field.type), pa.array([final(total)], _arrow_type(result_type))],
            names=[key, out],
        )

    partial = df.select(key, value).mapInArrow(partials, f"{key} {key_type}, _partial {partial_type}")
    return partial.groupBy(key).applyInArrow(combine, f"{key} {key_type}, {out} {result_type}")


def count_initial(values: pa.Array) -> int:
    return len(values)


def count_merge(partials: pa.Array) -> int:
    return int(pc.sum(partials).as_py() or 0)


def identity(x):
    return x


def _arrow_type(spark_type: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}[spark_type]


def chunked_aggregate(
    df: DataFrame,
    key: str,
    value: str,
    start: Callable[[], object],
    step: Callable[[object, pa.Array], object],
    finish: Callable[[object], object],
    result_type: str,
    out: str,
    pre_aggregate: bool = True,
) -> DataFrame:
    """A user aggregate fed each group as a stream of Arrow batches.

    Only the running state (``start`` / ``step`` / ``finish``) is kept, so
    a group never has to fit in memory whole.  With ``pre_aggregate`` (for
    states that are values of the input type, such as a maximum), each
    task first folds its own rows per key, so a hot key reaches the
    grouped step as one value per batch rather than as all its rows.
    """
    key_type = df.schema[key].dataType.simpleString()
    value_type = df.schema[value].dataType.simpleString()
    out_type = _arrow_type(result_type)
    frame = df.select(key, value)

    if pre_aggregate:

        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                table = pa.Table.from_batches([batch])
                keys_out, states = [], []
                for k, rows in key_runs(table, key):
                    keys_out.append(k)
                    states.append(step(start(), rows.column(value).combine_chunks()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys_out, table.schema.field(key).type), pa.array(states, table.schema.field(value).type)],
                    names=[key, value],
                )

        frame = frame.mapInArrow(fold, f"{key} {key_type}, {value} {value_type}")

    def run(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, key_field = start(), None
        for batch in batches:
            key_field = batch.schema.field(key)
            state = step(state, batch.column(value))
        k = keys[0].as_py() if isinstance(keys[0], pa.Scalar) else keys[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k], key_field.type), pa.array([finish(state)], out_type)], names=[key, out]
        )

    return frame.groupBy(key).applyInArrow(run, f"{key} {key_type}, {out} {result_type}")


def max_start():
    return None


def max_step(state, values: pa.Array):
    m = pc.max(values).as_py()
    if m is None:
        return state
    return m if state is None else max(state, m)


def _bigint_max(values: pa.Array) -> int:
    return pc.max(values).as_py()


bigint_max = F.arrow_udf(_bigint_max, T.LongType())


def register_bigint_max(spark: SparkSession, name: str = "bigint_max"):
    """Register the exact 64-bit maximum aggregate for SQL callers."""
    return spark.udf.register(name, bigint_max)
