"""CRC-32 of many overlapping spans of one byte array at once.

A checksum is linear: each byte adds (by exclusive or) a value that depends on the byte and on its
distance from the end of the span, and the length adds a constant.  Both come from tables.  Spans
longer than the tables are cut into blocks from their end, and the blocks are folded in order.
"""

from __future__ import annotations

import numpy as np

REACH = 256  # distances from the end that the table covers
_AT_ONCE = 1 << 20  # bytes whose contributions are held at a time
_START = np.uint32(0xFFFFFFFF)  # the register before the first byte, and the mask on the result


def _register_table() -> np.ndarray:
    """The register after one byte, for all bytes (reflected polynomial of CRC-32)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(0xEDB88320)
    return table


_ONE = _register_table()


def _after_zeros(register: np.ndarray, zeros: int) -> list[np.ndarray]:
    """The register after 0, 1, ... ``zeros`` zero bytes."""
    states = [register]
    for _ in range(zeros):
        register = (register >> 8) ^ _ONE[register & 0xFF]
        states.append(register)
    return states


_BY_DISTANCE = np.concatenate(_after_zeros(_ONE, REACH - 1))  # at distance * 256 + byte
_BY_LENGTH = np.concatenate(_after_zeros(np.array([_START]), REACH))  # of a first block
# What each of a register's four bytes becomes after a whole block.
_BLOCK_LATER = [_after_zeros(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), REACH)[-1] for k in range(4)]


def _contributions(data: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exclusive or of all bytes' contributions, per block of at most REACH bytes that ends before ``ends``."""
    total = np.cumsum(sizes)
    result = np.empty(len(sizes), np.uint32)
    cuts = np.searchsorted(total, np.arange(0, total[-1], _AT_ONCE), "right")
    for lo, hi in zip(cuts, [*cuts[1:], len(sizes)]):
        if lo == hi:
            continue
        size = sizes[lo:hi]
        stops = np.cumsum(size)
        distance = np.repeat(stops - 1, size) - np.arange(stops[-1])
        letters = data[np.repeat(ends[lo:hi] - 1, size) - distance]
        result[lo:hi] = np.bitwise_xor.reduceat(_BY_DISTANCE[distance << 8 | letters], stops - size)
    return result


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each span; spans may overlap but not be empty."""
    if not len(starts):
        return np.empty(0, np.uint32)
    blocks = (ends - starts - 1) // REACH + 1
    first_sizes = ends - starts - (blocks - 1) * REACH
    firsts = np.cumsum(blocks) - blocks
    if len(starts) == firsts[-1] + blocks[-1]:
        return _BY_LENGTH[first_sizes] ^ _contributions(data, ends, first_sizes) ^ _START
    behind = np.repeat(firsts + blocks, blocks) - 1 - np.arange(firsts[-1] + blocks[-1])  # blocks after each
    sizes = np.full(len(behind), REACH)
    sizes[firsts] = first_sizes
    own = _contributions(data, np.repeat(ends, blocks) - behind * REACH, sizes)
    register = _BY_LENGTH[first_sizes] ^ own[firsts]
    longer, n = np.flatnonzero(blocks > 1), 1
    while len(longer):
        now = register[longer]
        later = [_BLOCK_LATER[k][(now >> np.uint32(8 * k)) & 0xFF] for k in range(4)]
        register[longer] = later[0] ^ later[1] ^ later[2] ^ later[3] ^ own[firsts[longer] + n]
        n += 1
        longer = longer[blocks[longer] > n]
    return register ^ _START
