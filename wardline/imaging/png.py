"""Decoder that reads PNG files as greyscale images."""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each colour type, the RGB-to-greyscale weights, and the (first column, first row,
# column step, row step) of each Adam7 interlacing pass.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_LUMA_WEIGHTS = np.array([0.299, 0.587, 0.114], np.float32)
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)
_PALETTE_COLOR_TYPE = 3
_STRIP_BYTES = 2**23
# Deflate's maximum compression ratio. A header that implies a higher ratio indicates a corrupt file.
_MAX_DEFLATE_RATIO = 1032


def decode(
    content: bytes,
) -> tuple[int, int, Iterator[tuple[range, range, np.ndarray]]]:
    """Decode a PNG into its height, width and greyscale strips (0-255). Raises if it is truncated or corrupt."""
    chunks = _read_chunks(content)
    width, height, depth, color_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    channels = _CHANNELS[color_type]
    if not 0 < width * height * channels * depth <= 8 * _MAX_DEFLATE_RATIO * len(
        content
    ) or depth not in (1, 2, 4, 8, 16):
        raise ValueError("impossible size or depth")

    def to_greyscale(samples: np.ndarray) -> np.ndarray:
        if color_type == _PALETTE_COLOR_TYPE:
            return (
                np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3) @ _LUMA_WEIGHTS
            )[samples[..., 0]]
        return (
            samples[..., :3] @ _LUMA_WEIGHTS if channels >= 3 else samples[..., 0]
        ) * np.float32(255 / (2**depth - 1))

    def iter_strips() -> Iterator[tuple[range, range, np.ndarray]]:
        decompressor = zlib.decompressobj()
        compressed = chunks[b"IDAT"]
        for col_start, row_start, col_step, row_step in (
            _ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]
        ):
            rows = range(row_start, height, row_step)
            columns = range(col_start, width, col_step)
            lines = np.zeros((1, (len(columns) * channels * depth + 7) // 8), np.uint8)
            while rows and columns:
                num_rows = min(len(rows), _STRIP_BYTES // (len(columns) * channels) + 1)
                raw = decompressor.decompress(
                    compressed, num_rows * (1 + lines.shape[1])
                )
                compressed = decompressor.unconsumed_tail
                filtered = np.frombuffer(raw, np.uint8).reshape(
                    num_rows, 1 + lines.shape[1]
                )
                lines = _unfilter(filtered, lines[-1], max(1, channels * depth // 8))
                samples = _unpack_samples(lines, depth)[
                    :, : len(columns) * channels
                ].reshape(num_rows, -1, channels)
                yield rows[:num_rows], columns, to_greyscale(samples)
                rows = rows[num_rows:]

    return height, width, iter_strips()


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Read chunks up to IEND and return their data concatenated by chunk type."""
    chunks: dict[bytes, list[bytes]] = {}
    position = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, position)
        data = content[position + 8 : position + 8 + length]
        if struct.unpack_from(">I", content, position + 8 + length)[0] != zlib.crc32(
            data, zlib.crc32(chunk_type)
        ):
            raise ValueError("wrong checksum")
        chunks.setdefault(chunk_type, []).append(data)
        position += length + 12
    return {chunk_type: b"".join(data) for chunk_type, data in chunks.items()}


def _unfilter(
    lines: np.ndarray, previous_line: np.ndarray, bytes_per_pixel: int
) -> np.ndarray:
    """Reverse each scanline's filter.

    A pixel depends only on those to its left and above it, so each anti-diagonal is decoded in one vectorised step.
    """
    filter_types = lines[:, :1]
    residuals = lines[:, 1:].reshape(len(lines), -1, bytes_per_pixel)
    if not filter_types.any():
        return lines[:, 1:]
    height, width = residuals.shape[:2]
    decoded = np.zeros((height + 1, width + 1, bytes_per_pixel), np.int16)
    decoded[0, 1:] = previous_line.reshape(width, -1)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, above, upper_left = neighbours = np.stack(
            [decoded[y + 1, x], decoded[y, x + 1], decoded[y, x]]
        )
        paeth = np.choose(
            np.abs(left + above - upper_left - neighbours).argmin(0), neighbours
        )
        predicted = np.choose(
            filter_types[y], [0, left, above, (left + above) // 2, paeth]
        )
        decoded[y + 1, x + 1] = (residuals[y, x] + predicted) % 256
    return decoded[1:, 1:].astype(np.uint8).reshape(height, -1)


def _unpack_samples(lines: np.ndarray, depth: int) -> np.ndarray:
    if depth >= 8:
        return np.ascontiguousarray(lines).view(f">u{depth // 8}")
    return np.unpackbits(lines, axis=1).reshape(len(lines), -1, depth) @ (
        1 << np.arange(depth)[::-1]
    )
