"""Minimal PNG and JPEG encoders for test images."""

import struct
import zlib

import numpy as np


def png_file(pixels, filters=(0,)):
    """Encode pixels as an 8-bit greyscale or RGB PNG, cycling through ``filters`` by scanline."""
    height, width = pixels.shape[:2]
    bpp = 3 if pixels.ndim == 3 else 1
    padded = np.pad(pixels.reshape(height, -1).astype(int), [(1, 0), (bpp, 0)]).tolist()
    scanlines = bytearray()
    for y in range(height):
        scanlines.append(filter_type := filters[y % len(filters)])
        for value, left, above, upper_left in zip(
            padded[y + 1][bpp:], padded[y + 1], padded[y][bpp:], padded[y]
        ):
            paeth = min(
                (left, above, upper_left),
                key=lambda neighbour: abs(left + above - upper_left - neighbour),
            )
            scanlines.append(
                (value - (0, left, above, (left + above) // 2, paeth)[filter_type])
                % 256
            )
    return png_from_scanlines(width, height, bpp, scanlines)


def png_from_scanlines(width, height, bpp, scanlines):
    """Build an 8-bit PNG with ``bpp`` bytes per pixel from filtered scanlines."""
    header = struct.pack(">IIBBBBB", width, height, 8, bpp - 1, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines, 1), b"IEND")
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def jpeg_from_blocks(levels, bit_depth):
    """Build a greyscale JPEG with ``bit_depth`` bits per sample as a row of uniform 8x8 blocks, one per level."""

    def build_segment(marker, data):
        return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data

    bits = ""
    for dc_diff in (8 * np.diff(levels, prepend=2 ** (bit_depth - 1))).tolist():
        size = abs(dc_diff).bit_length()
        value = (
            f"{dc_diff if dc_diff > 0 else dc_diff + 2**size - 1:0{size}b}"
            if size
            else ""
        )
        bits += f"{size:05b}{value}0"
    bits += "1" * (-len(bits) % 8)
    # Each DC size category has a 5-bit Huffman code, and end-of-block is the only AC symbol.
    huffman_tables = bytes(
        [0x00, 0, 0, 0, 0, 16, *[0] * 11, *range(16), 0x10, 1, *[0] * 15, 0]
    )
    segments = (
        build_segment(0xDB, bytes([0, *[1] * 64])),
        build_segment(
            0xC1,
            struct.pack(">BHH", bit_depth, 8, 8 * len(levels)) + bytes([1, 1, 0x11, 0]),
        ),
        build_segment(0xC4, huffman_tables),
        build_segment(0xDA, bytes([1, 1, 0, 0, 63, 0])),
    )
    scan = int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\x00")
    return b"\xff\xd8" + b"".join(segments) + scan + b"\xff\xd9"
