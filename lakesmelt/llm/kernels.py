"""Run NumPy and Arrow kernels on size-bounded slices within Spark tasks."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20


class _PickledWithCode:
    """Serialises a value with cloudpickle to include its class definition, and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the Python workers, which reuse it and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices whose ``sizes`` sum to at most ``limit``. An oversized row gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or numeric list, or zero for null."""
    if pa.types.is_list(values.type):
        return (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()


def apply_kernel(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``kernel`` to ``column`` in an Arrow UDF, one slice at a time. No other column leaves the JVM."""
    broadcast_kernel = share(spark, kernel)

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(byte_sizes(batch)):
                yield broadcast_kernel.value(batch[row_slice])

    return apply(column)
