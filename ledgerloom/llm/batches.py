"""Apply NumPy functions to a text column in batches of a few hundred kilobytes."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 256 << 10

TextBatchFunction = Callable[[list[str]], Mapping[str, Sequence]]


def get_byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text; 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0), np.int64)


def iter_text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """Yield whole texts, in order, in lists of about ``SLICE_BYTES``. Nulls become ""."""
    sizes = get_byte_sizes(texts) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield [text or "" for text in texts[start:stop].to_pylist()]


def with_text_results(
    df: DataFrame,
    column: str,
    result_ddl: str,
    make_batch_fn: Callable[[], TextBatchFunction],
) -> DataFrame:
    """Add the columns declared in ``result_ddl``, replacing any existing columns with those names.

    ``make_batch_fn`` is called once per task. It returns a function that maps a list of texts to
    the values of each result column. Only ``column`` is sent to Python, and nothing is shuffled.
    """
    schema = StructType.fromDDL(result_ddl)
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for texts in iter_text_slices(batch):
                values = batch_fn(texts)
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator so filtering on a result can't make Spark evaluate it twice.
    result_columns = inline(array(text_results(col(column).cast("string"))))
    return df.drop(*schema.names).select("*", result_columns)
