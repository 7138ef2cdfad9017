"""Vectorized masked CRC-32C checksums for batches of messages.

A CRC is linear, so the blocks of all messages are checksummed in parallel. Each block's CRC is then
shifted past the remaining blocks of its message, and the results are combined with XOR.
"""

from collections.abc import Sequence

import numpy as np

from mentionlake.llm.arrays import lengths_to_offsets

# The reflected Castagnoli polynomial, and the constant that TFRecord files add to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_BLOCK_WORDS = 32
_BLOCK_BYTES = 4 * _BLOCK_WORDS


def _advance_registers(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Apply a linear map to each CRC register by looking up its four bytes in `table`."""
    register_bytes = np.ascontiguousarray(registers, "<u4")[..., None].view(np.uint8)
    t0, t1, t2, t3 = (table[i].take(register_bytes[..., i]) for i in range(4))
    return t0 ^ t1 ^ t2 ^ t3


def _build_zero_shift_tables() -> list[np.ndarray]:
    """Build lookup tables, where table n advances a CRC register by 2**n zero words."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    tables = [table]
    for _ in range(30):
        tables.append(_advance_registers(tables[-1], tables[-1]))
    return tables


_ZERO_SHIFT_TABLES = _build_zero_shift_tables()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message. Requires at least one message, each at least four bytes long."""
    lengths = np.array([len(message) for message in messages])
    # Leading zeros do not change a zero register, so left-pad messages to a multiple of the block size.
    padding = -lengths % _BLOCK_BYTES
    padded = bytearray().join(
        part for pair in zip(map(bytes, padding.tolist()), messages) for part in pair
    )
    offsets = lengths_to_offsets((lengths + padding) // _BLOCK_BYTES)
    data = np.frombuffer(padded, np.uint8)
    # Initializing the register to all ones is equivalent to inverting the first four bytes.
    data[(offsets[:-1] * _BLOCK_BYTES + padding)[:, None] + np.arange(4)] ^= 0xFF

    registers = np.zeros(offsets[-1], np.uint32)
    for words in data.view("<u4").reshape(-1, _BLOCK_WORDS).T.copy():
        registers = _advance_registers(_ZERO_SHIFT_TABLES[0], registers ^ words)
    trailing_words = (
        np.repeat(offsets[1:], np.diff(offsets)) - 1 - np.arange(offsets[-1])
    ) * _BLOCK_WORDS
    for bit in range(int(trailing_words.max()).bit_length()):
        blocks_to_shift = np.flatnonzero(trailing_words >> bit & 1)
        registers[blocks_to_shift] = _advance_registers(
            _ZERO_SHIFT_TABLES[bit], registers[blocks_to_shift]
        )
    return ~np.bitwise_xor.reduceat(registers, offsets[:-1])


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Compute `crc32c`, rotated and offset so that it stays reliable on data with embedded checksums."""
    checksums = crc32c(messages)
    return (((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)).tolist()
