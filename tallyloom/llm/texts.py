"""Vectorized extraction of words, lines and character classes from Arrow buffers.

Tasks process rows in blocks of about 1 MB, so memory usage depends on the longest text rather than
on the partition size. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8, struct
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_budget,
    from_blobs,
    sizes_to_offsets,
    positions_within_rows,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    mix64,
    to_blobs,
)

BLOCK_BYTES = 2**20
BYTES_PER_ROW = 256
BATCH_BYTES = 7 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")
LETTER, CAPITAL, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(len(CHARACTER_CLASSES))
# Flag added to the character class of each UTF-8 continuation byte.
UTF8_CONTINUATION = 8
# Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
_MARKUP_CHARS = "#%&*/@\\_{}[]"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category in ("Lu", "Lt"):
        return CAPITAL
    if character in _MARKUP_CHARS:
        return SYMBOL
    return {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], SYMBOL
    )


_BYTE_CLASSES = bytes(_classify_character(chr(code)) for code in range(256))


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a sliding uint64 view whose n-th element holds the eight bytes at offset n."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges in a buffer, such as words. `offsets` delimits the spans of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each span."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each span, or its first `max_bytes` bytes, in eight-byte chunks."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        windows = _sliding_uint64_view(self.data)
        heads = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_spans = np.flatnonzero(lengths > 8)
        offsets = sizes_to_offsets((lengths[long_spans] - 1) // 8)
        span_indices = long_spans[offsets_to_row_indices(offsets)]
        byte_offsets = 8 * (positions_within_rows(offsets) + 1)
        tails = windows[self.starts[span_indices] + byte_offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        hashes[long_spans] += row_sums(
            mix64(mix64(tails) + byte_offsets.view(np.uint64)), offsets
        )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the spans at `indices` as a string array."""
        lengths = self.lengths[indices]
        data = self.data[concat_ranges(self.starts[indices], lengths)]
        return to_blobs(data, sizes_to_offsets(lengths)).cast(pa.string())


class TextBuffer:
    """A column's UTF-8 bytes, with a line feed after each text. Nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.offsets = from_blobs(terminated, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(bytearray(self.data).translate(table), np.uint8)

    @cached_property
    def in_word(self) -> np.ndarray:
        """A mask of the bytes that are not ASCII whitespace (space, or tab through CR)."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def classes(self) -> np.ndarray:
        """Return each byte's character class. Only distinct characters are classified in Python."""
        classes = self.translate(_BYTE_CLASSES)
        lead_indices = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2 + (self.data[lead_indices] >= 0xE0) + (self.data[lead_indices] >= 0xF0)
        )
        encoded = (
            _sliding_uint64_view(self.data)[lead_indices] & _LOW_BYTE_MASKS[widths]
        )
        codes, distinct = pd.factorize(encoded)
        characters = (
            code.to_bytes(4, "little").decode()[0] for code in distinct.tolist()
        )
        classes[lead_indices] = np.fromiter(
            map(_classify_character, characters), np.uint8
        )[codes]
        classes[concat_ranges(lead_indices + 1, widths - 1)] = np.repeat(
            classes[lead_indices] + UTF8_CONTINUATION, widths - 1
        )
        return classes

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by `mask`, which must exclude line feeds."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(boundaries[0::2], boundaries[1::2])

    def words(self) -> ByteSpans:
        """Split the texts on ASCII whitespace."""
        return self.runs(self.in_word)

    def lines(self) -> ByteSpans:
        """Split the texts on line feeds, keeping empty lines."""
        ends = np.flatnonzero(self.data == 0x0A)
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> ByteSpans:
        return ByteSpans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )


def extract_terms(column: pa.Array) -> ByteSpans:
    """Extract lowercased runs of letters and digits in any script."""
    texts = TextBuffer(pc.utf8_lower(column))
    return texts.runs(texts.classes() & (UTF8_CONTINUATION - 1) <= DIGIT)


def iter_block_slices(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return row slices that split a text column into blocks of about `block_bytes`."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_budget(sizes + BYTES_PER_ROW, block_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the byte size of their `text` column."""
    for batch in batches:
        for block in iter_block_slices(batch["text"], block_bytes):
            yield batch[block]


def sanitize_text() -> Column:
    """Return the `text` column for Python workers, with invalid UTF-8 replaced by U+FFFD.

    Also lowers the Arrow batch size limit unless the session already sets one, because a task holds
    several off-heap copies of each batch and Spark lets text batches grow to 64 MB.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return make_valid_utf8(col("text").cast("string")).alias("text")


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of `columns` as an Arrow UDF. The first column must be text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_block_slices(batch.field(0), block_bytes):
                yield func(*batch[block].flatten())

    arguments = struct(
        *(column.alias(f"c{index}") for index, column in enumerate(columns))
    )
    return arrow_udf(apply, return_type)(arguments)


def with_text_columns(
    docs: DataFrame, func: Callable[..., dict], schema: str, *extra_inputs: Column
) -> DataFrame:
    """Add the columns `func` computes per text block, replacing any with the same name."""
    names = StructType.fromDDL(schema).names

    def compute_struct(*columns: pa.Array) -> pa.Array:
        return pa.record_batch(func(*columns)).select(names).to_struct_array()

    # Wrap the UDF in a generator so it runs once, even if a filter references its output columns.
    new_columns = inline(
        array(apply_text_udf(compute_struct, schema, sanitize_text(), *extra_inputs))
    )
    return docs.drop(*names).select("*", new_columns)
