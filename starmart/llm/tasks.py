"""Running NumPy and Arrow code inside Spark tasks, a few megabytes of text at a time."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.scratch import new_scratch_path
from starmart.warehouse.files import Files

SLICE_BYTES = 2 * 2**20

_PACKAGE = Path(__file__).parents[1]


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Set up the executors' Python workers. Unless they can import the library, send it through the shared folder."""
    # Unlike Arrow's own allocator, the system's gives freed memory back when asked to.
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    name = _PACKAGE.name

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"found": [find_spec(name) is not None]})

    if (
        spark.range(1, numPartitions=1)
        .mapInArrow(probe, "found boolean")
        .collect()[0]
        .found
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, name)}.zip"
    files = Files(spark, path)
    files.create(path, content.getvalue())
    spark.sparkContext.addPyFile(files.absolute(path))


def to_valid_utf8(text: str) -> Column:
    """The named column as valid UTF-8, with null read as empty."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts, each about ``slice_bytes`` long or ending in one longer text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    yield from (
        slice(first, last) for first, last in pairwise([*firsts.tolist(), len(texts)])
    )
    # Python workers outlive their tasks, and would otherwise hold on to the most memory they ever needed.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column holding what ``compute`` returns for each text. It sees slices of texts, and no null."""
    prepare_workers(spark)

    def by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_by_bytes(texts, slice_bytes):
                yield compute(texts[part])

    by_slice.__name__ = compute.__name__
    return F.arrow_udf(by_slice, result_type)(to_valid_utf8(text))
