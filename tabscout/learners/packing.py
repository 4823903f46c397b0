"""Compact, lossless encoding of numeric rows, for shuffles that replicate them many times.

Category codes, counts and measurements mostly have few decimal places, so they are stored as small scaled integers.
A column may also contain one exception value, such as an imputed mean. All other columns remain float64.
"""

import numpy as np

MAX_DIGITS = 6

_LAYOUT = np.dtype([("kind", "S2"), ("digits", "u1"), ("other", "f8")])


def pack(rows: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode a matrix, returning its serialized column layout and a matrix of each row's bytes."""
    columns, scales, exception_values = zip(
        *map(_downcast_column, np.ascontiguousarray(rows.T))
    )
    layout = np.array(
        list(
            zip((column.dtype.str[1:] for column in columns), scales, exception_values)
        ),
        _LAYOUT,
    )
    return layout.tobytes(), np.hstack(
        [column.view(np.uint8).reshape(len(rows), -1) for column in columns]
    )


def unpack(layout: bytes, packed: np.ndarray) -> np.ndarray:
    """Decode any rows that were packed with ``layout`` into a numeric matrix."""
    columns, offset = [], 0
    for dtype, scale, exception_value in np.frombuffer(layout, _LAYOUT).tolist():
        dtype = np.dtype(dtype.decode())
        column = packed[:, offset : offset + dtype.itemsize].view(dtype)[:, 0]
        offset = offset + dtype.itemsize
        columns.append(
            column
            if dtype == float
            else np.where(
                column == np.iinfo(dtype).min, exception_value, column / 10.0**scale
            )
        )
    return np.column_stack(columns)


def _downcast_column(column: np.ndarray) -> tuple[np.ndarray, int, float]:
    for scale in range(MAX_DIGITS + 1):
        scaled = np.rint(column.clip(-(2.0**31), 2.0**31) * 10.0**scale)
        is_lossless = (scaled / 10.0**scale == column) & (np.abs(scaled) < 2**31)
        exception_values = column[~is_lossless]
        if (exception_values == exception_values[:1]).all():
            dtype = np.min_scalar_type(
                -1 - int(np.abs(scaled[is_lossless]).max(initial=0))
            )
            return (
                np.where(is_lossless, scaled, np.iinfo(dtype).min).astype(dtype),
                scale,
                exception_values[:1].sum(),
            )
    return column, 0, 0.0
