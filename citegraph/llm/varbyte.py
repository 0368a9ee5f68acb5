"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. Each control byte stores ``length - 1`` for four
values in two bits each, lowest bits first (Lemire, Kurz and Rupp, "Stream VByte", 2018). Since no data
byte needs inspecting, a whole stream is decoded with one table lookup and one masked copy.
"""

from __future__ import annotations

import numpy as np

GROUP = 4

# Lookup tables indexed by control byte: the value lengths, their sum, and which of the 16 bytes are stored.
LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP) & 3) + 1
DATA_BYTES = LENGTHS.sum(axis=1)
STORED_BYTE_MASK = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 4 * GROUP)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes. The number of values must be a multiple of `GROUP`."""
    values = np.ascontiguousarray(values, "<u4")
    codes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    ).reshape(-1, GROUP)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, values.view(np.uint8).take(_stored_byte_indices(control))


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of `encode` back into the original values."""
    raw = np.zeros(4 * GROUP * len(control), np.uint8)
    raw[_stored_byte_indices(control)] = data
    return raw.view("<u4")


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(STORED_BYTE_MASK.take(control, axis=0))
