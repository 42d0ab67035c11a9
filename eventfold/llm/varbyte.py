"""Variable-byte encoding of uint32 values in 1 to 4 bytes, with lengths in separate control bytes.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). A control byte describes four
values, storing each byte count minus one in two bits, least significant first. The data stream
holds each value's low bytes, little-endian. The last group is zero-padded.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_BYTE_COUNTS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# Lookup table from control byte to a mask of which of the group's 16 bytes are stored.
_IS_STORED = (np.arange(4) < _BYTE_COUNTS[:, :, None]).reshape(256, 16)


def encode_varbyte(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the control bytes and data bytes."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    extra_bytes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = extra_bytes @ (1 << _SHIFTS)
    return control, groups.view(np.uint8).ravel().compress(
        _IS_STORED.take(control, 0).ravel()
    )


def decode_varbyte(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values from the control bytes and data bytes."""
    byte_positions = np.flatnonzero(_IS_STORED.take(control, 0))
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[byte_positions] = data
    return decoded.view("<u4")[:count]
