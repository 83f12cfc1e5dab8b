"""Decode image files into square thumbnails. All further processing is in ``functions.pixels``."""

import struct
import zlib
from collections.abc import Iterable

import numpy as np

from wardline.functions.pixels import IMAGE_SIZE
from wardline.imaging import jpeg, png


def decode(content: bytes) -> tuple[int, int, bytes] | None:
    """Return the width, height and ``thumbnail`` of a complete PNG or JPEG file of any size, otherwise ``None``."""
    try:
        height, width, strips = (
            png if content.startswith(png.SIGNATURE) else jpeg
        ).decode(content)
        return width, height, thumbnail(height, width, strips)
    except (ValueError, LookupError, struct.error, zlib.error):
        return None


def thumbnail(
    height: int, width: int, strips: Iterable[tuple[range, range, np.ndarray]]
) -> bytes:
    """Downsample ``(rows, columns, pixels)`` strips to ``IMAGE_SIZE`` by ``IMAGE_SIZE`` bytes by area averaging."""
    sums, counts = np.zeros((2, IMAGE_SIZE, IMAGE_SIZE))
    for rows, columns, pixels in strips:
        row_bins, row_starts, heights = np.unique(
            np.array(rows) * IMAGE_SIZE // height, return_index=True, return_counts=True
        )
        col_bins, col_starts, widths = np.unique(
            np.array(columns) * IMAGE_SIZE // width,
            return_index=True,
            return_counts=True,
        )
        sums[np.ix_(row_bins, col_bins)] += np.add.reduceat(
            np.add.reduceat(pixels, col_starts, 1, float), row_starts, 0
        )
        counts[np.ix_(row_bins, col_bins)] += np.outer(heights, widths)
    return (sums / np.maximum(counts, 1)).round().astype(np.uint8).tobytes()
