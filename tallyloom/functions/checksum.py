"""Line checksum used to assign each line to a dataset split.

Spark has no built-in sum over a string's characters. Combining `split` and `aggregate` is
interpreted character by character and is ten times slower than a table lookup on Arrow batches.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, encode

from tallyloom.session import register_module_by_value

register_module_by_value(__name__)

_QUOTES_CHECKSUM = sum(b'""')


def _build_code_unit_weights() -> np.ndarray:
    """Build a lookup table from each UTF-16 code unit to the byte sum of its ASCII JSON form."""
    hex_digits = np.array(list(b"0123456789abcdef"))
    code_units = np.arange(2**16)
    weights = sum(b"\\u") + sum(
        hex_digits[(code_units >> shift) & 15] for shift in (0, 4, 8, 12)
    )
    weights[:128] = [
        sum(json.dumps(chr(unit)).encode()) - _QUOTES_CHECKSUM for unit in range(128)
    ]
    return weights.astype(np.int16)


def _compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    weights = _build_code_unit_weights()
    for batch in batches:
        lines = batch.cast(pa.large_binary())
        _, offsets, data = lines.buffers()
        unit_offsets = (
            np.frombuffer(offsets, np.int64, len(lines) + 1, 8 * lines.offset) // 2
        )
        prefix_sums = np.zeros(unit_offsets[-1] + 1, np.int64)
        np.cumsum(
            weights[np.frombuffer(data, "<u2", unit_offsets[-1])], out=prefix_sums[1:]
        )
        null_mask = lines.is_null().to_numpy(zero_copy_only=False)
        yield pa.array(
            np.diff(prefix_sums[unit_offsets]) + _QUOTES_CHECKSUM, mask=null_mask
        )


def checksum(line: Column | str) -> Column:
    """Sum the character codes of a line's ASCII JSON encoding, including the quotes.

    The result depends only on the text, so identical lines get the same split in every run.
    For example, the checksum of the line `1` is 117.
    """
    return arrow_udf(_compute_checksums, "bigint")(encode(line, "UTF-16LE"))
