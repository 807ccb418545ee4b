"""Stream VByte codec (Lemire, Kurz and Rupp, 2018), which stores integers in one to four bytes.

Byte widths are stored separately from the data: two bits per integer and four integers per control
byte, least significant bits first. The decoder can thus locate every integer with a branchless
table lookup.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_WIDTHS_BY_CONTROL_BYTE = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASK_BY_WIDTH = np.array([256**width - 1 for width in range(5)], np.uint32)
_BYTE_MASK_BY_CODE = np.tri(4, dtype=bool)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = values.astype("<u4")
    codes = np.zeros(count_control_bytes(len(values)) * 4, np.uint8)
    for width in (1, 2, 3):
        codes[: len(values)] += values > _MASK_BY_WIDTH[width]
    control = sum(codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    byte_mask = _BYTE_MASK_BY_CODE.take(codes[: len(values)], axis=0)
    return control, values.view(np.uint8).compress(byte_mask.ravel())


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from control bytes and data bytes."""
    widths = _WIDTHS_BY_CONTROL_BYTE.take(control, axis=0).ravel()[:count]
    if len(widths) != count or widths.sum() != len(data):
        raise ValueError("the control bytes do not match the data bytes")
    padded = np.append(data, np.zeros(4, np.uint8))
    uint32_view = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    return (
        uint32_view[np.cumsum(widths, dtype=np.int64) - widths] & _MASK_BY_WIDTH[widths]
    )


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4
