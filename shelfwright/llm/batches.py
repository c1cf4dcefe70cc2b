"""Helpers for running NumPy kernels over UTF-8 text on executors, in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from shelfwright.llm.text import empty_string_if_null

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 2**20

Kernel = Callable[..., dict[str, pa.Array | np.ndarray]]


def text_bytes() -> Column:
    """Cast the ``text`` column to binary for use in tasks, treating null as empty."""
    return empty_string_if_null("text").cast("binary").alias("text")


def map_text_batches(
    docs: DataFrame,
    keep_cols: Sequence[Column | str],
    kernel: Kernel,
    added_schema: str,
    passed: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` in batches, returning ``keep_cols`` plus the kernel outputs declared in ``added_schema`` (DDL).

    The kernel receives a list of texts, followed by one list for each of the ``keep_cols`` named in ``passed``.
    """
    input_df = docs.select(*keep_cols, text_bytes())

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            passthrough = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            yield pa.record_batch(
                passthrough
                | kernel(*(chunk[name].to_pylist() for name in ("text", *passed)))
            )

    return input_df.mapInArrow(
        apply_kernel,
        StructType([*input_df.drop("text").schema, *StructType.fromDDL(added_schema)]),
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose total text size, excluding each slice's last row, is under ``CHUNK_BYTES``."""
    for batch in batches:
        start = n_bytes = 0
        for end, text in enumerate(batch["text"], 1):
            n_bytes += text.as_buffer().size
            if n_bytes >= CHUNK_BYTES or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, n_bytes = end, 0


def iter_byte_ngrams(
    texts: list[bytes], width: int, boundary: bytes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte of each text, as a big-endian integer of ``width`` bytes (at most 7).

    Each text is left-padded with ``boundary`` bytes and terminated by one, which also produces an n-gram. N-grams are
    yielded in size-bounded chunks, along with the number that each text contributes to the chunk.
    """
    padding = boundary * 7
    buffer = padding.join([b"", *texts, b""])
    windows = np.ndarray(len(buffer) - 7, dtype=">i8", buffer=buffer, strides=(1,))
    ngram_counts = np.array([len(text) + 1 for text in texts], dtype=np.int64)
    end_offsets = np.cumsum(ngram_counts + 6) - 6
    valid_mask = np.ones(len(windows), dtype=bool)
    valid_mask[end_offsets[:, None] + np.arange(6)] = False
    for start in range(0, len(windows), 2 * CHUNK_BYTES):
        end = start + 2 * CHUNK_BYTES
        ngrams = windows[start:end].astype(np.int64)[valid_mask[start:end]]
        ngrams &= (1 << 8 * width) - 1
        yield ngrams, end_offsets.clip(start, end) - (end_offsets - ngram_counts).clip(
            start, end
        )


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given lengths."""
    sums = np.zeros(len(lengths), dtype=dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=dtype
    )
    return sums


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
