"""Decoder that reads the luminance channel of baseline and progressive JPEG files as greyscale images."""

import re
import struct
from collections.abc import Iterator
from itertools import product

import numpy as np

SIGNATURE = b"\xff\xd8"

_FRAMES = (0xC0, 0xC1, 0xC2)
_HUFFMAN = 0xC4
_END = 0xD9
_SCAN = 0xDA
_QUANTISATION = 0xDB
_RESTART = 0xDD
_MARKER = re.compile(rb"\xff([^\x00\xd0-\xd7\xff])")
_RESTART_MARKER = re.compile(rb"\xff[\xd0-\xd7]")

# The 8x8 DCT basis function for each coefficient, in JPEG zigzag order.
_DCT_BASIS_1D = np.cos(np.outer(np.arange(8), np.arange(0.5, 8)) * np.pi / 8) / np.sqrt(
    [[8]] + [[4]] * 7
)
_ZIGZAG = sorted(
    product(range(8), repeat=2), key=lambda cell: (sum(cell), cell[1 - sum(cell) % 2])
)
_DCT_BASIS_2D = np.array(
    [np.outer(_DCT_BASIS_1D[row], _DCT_BASIS_1D[column]) for row, column in _ZIGZAG],
    np.float32,
)

# Lookup table of (symbol, code length), indexed by the next 16 bits of the stream.
HuffmanTable = list[tuple[int, int]]


def decode(
    content: bytes,
) -> tuple[int, int, Iterator[tuple[range, range, np.ndarray]]]:
    """Decode a JPEG into its height, width and greyscale strips (0-255). Raises if it is truncated or corrupt."""
    huffman_tables = {}
    quant_tables = {}
    restart_interval = 0
    frame = None
    position = len(SIGNATURE)
    while (marker := _next_marker(content, position))[1][0] != _END:
        position = marker.end() + struct.unpack_from(">H", content, marker.end())[0]
        marker_type = marker[1][0]
        data = content[marker.end() + 2 : position]
        if marker_type in _FRAMES:
            frame = _Frame(data, len(content))
        elif marker_type == _RESTART:
            restart_interval = int.from_bytes(data)
        elif marker_type == _SCAN and frame:
            frame.read_scan(
                data,
                content[position : _next_marker(content, position).start()],
                huffman_tables,
                restart_interval,
            )
        elif marker_type == _HUFFMAN:
            huffman_tables.update(_parse_huffman_tables(data))
        elif marker_type == _QUANTISATION:
            quant_tables.update(_parse_quantization_tables(data))
    if not (content.startswith(SIGNATURE) and frame and frame.has_pixels):
        raise ValueError("no picture")
    return frame.height, frame.width, frame.strips(quant_tables[frame.step_table])


def _next_marker(content: bytes, position: int) -> re.Match[bytes]:
    if marker := _MARKER.search(content, position):
        return marker
    raise ValueError("cut off")


def _parse_huffman_tables(data: bytes) -> Iterator[tuple[int, HuffmanTable]]:
    while data:
        code_lengths = [
            length
            for length, count in enumerate(data[1:17], start=1)
            for _ in range(count)
        ]
        huffman_table: HuffmanTable = []
        for symbol, length in zip(data[17:], code_lengths):
            huffman_table += [(symbol, length)] * 2 ** (16 - length)
        yield data[0], huffman_table
        data = data[17 + len(code_lengths) :]


def _parse_quantization_tables(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    while data:
        quant_table = np.frombuffer(data, ">u2" if data[0] > 15 else "u1", 64, offset=1)
        yield data[0] & 15, quant_table
        data = data[1 + quant_table.nbytes :]


class _Frame:
    """A JPEG frame's layout and the DCT coefficients of its luminance blocks."""

    def __init__(self, header: bytes, file_bytes: int):
        self.depth, self.height, self.width = struct.unpack_from(">BHH", header)
        components = list(struct.iter_unpack("BBB", header[6:]))
        self.blocks_per_unit = {
            component_id: (sampling & 15, sampling >> 4)
            for component_id, sampling, _ in components
        }
        self.luma, _, self.step_table = components[0]
        v_blocks, h_blocks = self.blocks_per_unit[self.luma]
        # Every block of 64 pixels takes at least one bit, so the file size bounds the pixel count.
        if (
            self.depth not in (8, 12)
            or not 0 < self.height * self.width <= 512 * file_bytes
            or not v_blocks * h_blocks
        ):
            raise ValueError("impossible size or depth")
        self.units = (
            -(-self.height // (8 * v_blocks)),
            -(-self.width // (8 * h_blocks)),
        )
        self.luminance = np.zeros(
            (self.units[0] * v_blocks, self.units[1] * h_blocks, 64), np.float32
        )
        self.has_pixels = False

    def strips(
        self, quant_table: np.ndarray
    ) -> Iterator[tuple[range, range, np.ndarray]]:
        for top in range(0, self.height, 256):
            rows = range(top, min(top + 256, self.height))
            blocks = np.tensordot(
                self.luminance[top // 8 : top // 8 + 32] * quant_table, _DCT_BASIS_2D, 1
            )
            pixels = blocks.transpose(0, 2, 1, 3).reshape(8 * len(blocks), -1)[
                : len(rows), : self.width
            ]
            yield rows, range(self.width), np.clip(
                pixels / 2 ** (self.depth - 8) + 128, 0, 255
            )

    def read_scan(
        self,
        header: bytes,
        encoded: bytes,
        huffman_tables: dict[int, HuffmanTable],
        restart_interval: int,
    ) -> None:
        table_selectors, (band_start, band_end, approximation) = (
            dict(struct.iter_unpack("BB", header[1:-3])),
            header[-3:],
        )
        if self.luma not in table_selectors:
            return
        is_single_component, (is_refinement, shift) = len(table_selectors) == 1, divmod(
            approximation, 16
        )
        rows, columns = (
            (-(-self.height // 8), -(-self.width // 8))
            if is_single_component
            else self.units
        )
        segments = _RESTART_MARKER.split(encoded)
        mcus_per_segment = restart_interval or rows * columns
        for mcu_index, (row, column) in enumerate(product(range(rows), range(columns))):
            if mcu_index % mcus_per_segment == 0:
                reader = _BitReader(segments[mcu_index // mcus_per_segment])
                dc_values = dict.fromkeys(table_selectors, 0)
            for component_id, selector in table_selectors.items():
                v_blocks, h_blocks = (
                    (1, 1)
                    if is_single_component
                    else self.blocks_per_unit[component_id]
                )
                for y, x in product(range(v_blocks), range(h_blocks)):
                    block_index = row * v_blocks + y, column * h_blocks + x
                    block = (
                        self.luminance[block_index].tolist()
                        if component_id == self.luma
                        else [0] * 64
                    )
                    if band_start == 0:
                        dc_values[component_id] = (
                            reader.take(1)
                            if is_refinement
                            else dc_values[component_id]
                            + reader.difference(huffman_tables[selector >> 4])
                        )
                        block[0] += dc_values[component_id] << shift
                    if band_end > 0:
                        reader.fill(
                            block,
                            huffman_tables[16 + (selector & 15)],
                            max(band_start, 1),
                            band_end,
                            1 << shift,
                        )
                    if component_id == self.luma:
                        self.luminance[block_index] = block
        self.has_pixels = True


class _BitReader:
    """Bit reader for the Huffman-coded segment between two restart markers."""

    def __init__(self, encoded: bytes):
        self.data = encoded.replace(b"\xff\x00", b"\xff") + b"\xff\xff"
        self.position = self.empty_blocks = 0

    def take(self, count: int) -> int:
        byte_index, bit_offset = divmod(self.position, 8)
        self.position += count
        window = (
            self.data[byte_index] << 16
            | self.data[byte_index + 1] << 8
            | self.data[byte_index + 2]
            if count
            else 0
        )
        return window >> (24 - bit_offset - count) & (1 << count) - 1

    def symbol(self, huffman_table: HuffmanTable) -> int:
        symbol, length = huffman_table[self.take(16)]
        self.position -= 16 - length
        return symbol

    def signed(self, count: int) -> int:
        value = self.take(count)
        return value if 2 * value >= 1 << count else value + 1 - (1 << count)

    def difference(self, huffman_table: HuffmanTable) -> int:
        return self.signed(self.symbol(huffman_table))

    def fill(
        self,
        block: list[float],
        huffman_table: HuffmanTable,
        index: int,
        last: int,
        scale: int,
    ) -> None:
        """Decode a band's new AC coefficients into ``block`` and refine those set by earlier scans by one bit."""
        while index <= last:
            zero_run, size = (
                (0, 0) if self.empty_blocks else divmod(self.symbol(huffman_table), 16)
            )
            if not size and zero_run < 15:
                self.empty_blocks, zero_run = (
                    self.empty_blocks or (1 << zero_run) + self.take(zero_run),
                    64,
                )
                if not any(block[index:]):
                    break
            value = self.signed(size) * scale
            while index <= last and (block[index] or zero_run):
                if block[index]:
                    block[index] += self.take(1) * (
                        scale if block[index] > 0 else -scale
                    )
                else:
                    zero_run -= 1
                index += 1
            if value:
                block[index] = value
            index += 1
        self.empty_blocks = max(0, self.empty_blocks - 1)
