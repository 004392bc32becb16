"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored separately from the data.

Each value takes one to four little-endian data bytes. A control byte holds the lengths of four values,
two bits each, lowest bits first (Lemire et al., "Stream VByte", 2018). Every sequence starts on a new control
byte, so it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from tidemart.llm.batches import binary_array, offsets, concat_ranges

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup table from a control byte to the byte lengths of its four values.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
# Bit masks, indexed by byte length, that extract a value from a four-byte read.
_MASKS = np.array([256**length - 1 for length in range(5)], np.uint32)


def encode(
    values: np.ndarray, counts: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Encode concatenated sequences of lengths `counts`, returning the control bytes and data bytes of each."""
    values = values.astype("<u4")
    extra_bytes = sum((values > mask).view(np.uint8) for mask in _MASKS[1:4])
    control_bounds = _control_bounds(counts)
    length_codes = np.zeros(4 * control_bounds[-1], np.uint8)
    length_codes[concat_ranges(4 * control_bounds[:-1], counts)] = extra_bytes
    control = sum(
        length_codes[position::4] << shift for position, shift in enumerate(_SHIFTS)
    )
    data = values.view("u1")[_MASKS[extra_bytes + 1].astype("<u4").view("u1") > 0]
    return binary_array(control, control_bounds), binary_array(
        data, offsets(extra_bytes + 1)[offsets(counts)]
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive sequences from their concatenated control bytes and data bytes."""
    lengths = _LENGTHS.take(control, axis=0).ravel()[
        concat_ranges(4 * _control_bounds(counts)[:-1], counts)
    ]
    starts = offsets(lengths)
    if starts[-1] != len(data):
        raise ValueError(
            f"The control bytes describe {starts[-1]} data bytes, but there are {len(data)}."
        )
    uint32_at_offset = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=(1,))
    return uint32_at_offset[starts[:-1]] & _MASKS[lengths]


def _control_bounds(counts: np.ndarray) -> np.ndarray:
    return offsets((counts + 3) // 4)
