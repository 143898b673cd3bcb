"""Arrow UDF helpers for applying Python functions to whole texts in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.documents import text_of, get_unused_column_name

SLICE_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split `texts` into contiguous slices. A slice may exceed `slice_bytes` by less than the size of its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def with_batch_columns(
    df: DataFrame,
    schema: str,
    batch_fn: Callable[..., Sequence],
    *extra_columns: Column,
    text_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in the DDL `schema` by applying `batch_fn` to one slice of rows at a time.

    `batch_fn` receives the texts as a list of UTF-8 bytes, followed by a list for each of `extra_columns`, and returns
    one sequence of values per output column. All other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in slice_by_bytes(inputs[0], slice_bytes):
                results = batch_fn(
                    *(column[row_slice].to_pylist() for column in inputs)
                )
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    arguments = (text_of(text_column).cast("binary"), *extra_columns)
    input_struct = struct(
        *(
            argument.alias(f"argument{index}")
            for index, argument in enumerate(arguments)
        )
    )
    result_column = get_unused_column_name(df, "_annotated")
    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for a downstream filter.
    df = df.withColumn(
        result_column, process_batches.asNondeterministic()(input_struct)
    )
    return df.withColumns(
        {name: col(result_column)[name] for name in result_type.names}
    ).drop(result_column)


def make_batch_function(row_fn: Callable[..., tuple]) -> Callable[..., Sequence]:
    """Wrap a per-text function that returns one value per output column as a `batch_fn` for `with_batch_columns`."""
    return lambda *columns: list(zip(*map(row_fn, *columns)))
