"""Arrow UDF helpers for processing text in batches of a few megabytes."""

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketlake.sources import files

# Maps a batch of texts to one value per text.
Kernel = Callable[[pa.Array], Iterable]

_SLICE_BYTES = 2 << 20


def map_texts(make_kernel: Callable[[], Kernel], data_type: str) -> Column:
    """Apply a kernel to the ``text`` column, treating null as an empty string.

    Each task creates one kernel, which may hold lookup tables and caches. Only the text column is sent to Python,
    and individual texts are never split.
    """
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for texts in _slices(batch):
                yield pa.array(list(kernel(texts)), arrow_type)

    # Mark the UDF as nondeterministic so that the optimizer doesn't inline it into a later filter and run it twice.
    kernel_udf = arrow_udf(apply_kernel, spark_type).asNondeterministic()
    return kernel_udf(coalesce(make_valid_utf8("text"), lit("")))


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts, lengths)


def read_tokenizer(spark: SparkSession, name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from any filesystem, defaulting to the local path in ``TOKENIZER_DIR``."""
    directory = directory or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    definition = files.read_text(spark, f"{directory}/{name}")
    if definition is None:
        raise FileNotFoundError(f"there is no tokenizer {name} in {directory}")
    return definition
