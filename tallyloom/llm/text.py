"""Helpers shared by the text operators: document columns and bounded slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Native words: the same rule as ``bytes.split()`` on UTF-8.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(column: str) -> Column:
    """The text as UTF-8 bytes; null becomes the empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def slices(frames: Iterable[pd.DataFrame], column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Cut batches into runs of rows whose texts add up to about ``max_bytes``.

    Working memory then follows the slice, not the batch. A longer text makes
    a slice of its own; no row is dropped or cut.
    """
    for frame in frames:
        if frame.empty:
            continue
        at = np.cumsum(frame[column].str.len().to_numpy(dtype=np.int64)) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(at)) + 1), len(frame)]
        for a, b in zip(edges, edges[1:]):
            yield frame.iloc[a:b].reset_index(drop=True)


def batch_slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same for Arrow batches; an empty batch gives none."""
    for batch in batches:
        if batch.num_rows:
            at = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
            edges = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]))


# Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))


def code_point_offsets(data: bytes, offsets: list[int]) -> list[int]:
    """Byte offsets (ascending or not) turned into code-point offsets."""
    if data.isascii():
        return offsets
    starts = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return [int(starts[o - 1]) if o else 0 for o in offsets]
