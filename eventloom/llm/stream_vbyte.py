"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode unsigned 32-bit integers in 1 to 4 bytes each.

Lengths and data are stored separately. Each control byte holds four 2-bit codes (byte length minus
one), lowest bits first. The data stream holds each integer's low bytes in little-endian order.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup table from control byte to a mask of which of its four integers' 16 bytes are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = np.bitwise_or.reduce(length_codes.reshape(-1, 4).T << _SHIFTS[:, None])
    return control, values.view(np.uint8)[_stored(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    decoded_bytes = np.zeros(4 * count, np.uint8)
    decoded_bytes[_stored(control, count)] = data
    return decoded_bytes.view("<u4")


def _stored(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
