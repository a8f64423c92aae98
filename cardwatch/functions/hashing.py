"""Keyed uniform draws that do not depend on partitioning or row order.

``u(seed, tag, k1, k2, ...)`` joins its arguments as text with ':', takes the MD5,
reads its first 13 hex digits as an integer ``h`` and returns ``(h + 0.5) / 2^52``.
Every random choice in the package (splits, samples, bootstrap draws) is such a
draw, so a rerun on another cluster gives the same rows and SQL engines can
reproduce it.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)


def _as_text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def keyed_hash_text(*parts) -> Column:
    """The text that is hashed: all parts joined by ':'. Parts must be non-null."""
    return F.concat_ws(":", *[_as_text(p) for p in parts])


def uniform_of_text(text: Column) -> Column:
    """The draw of an already joined key text."""
    digits = F.substring(F.md5(text), 1, 13)
    h = F.conv(digits, 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_52)


def keyed_uniform(seed, tag, *keys) -> Column:
    """A double in (0, 1) drawn from ``seed``, ``tag`` and the keys (columns or constants)."""
    return uniform_of_text(keyed_hash_text(seed, tag, *keys))


def split_draw(key: Column, seed: int = 26, tag: str = "split") -> Column:
    """The draw that decides training or validation for one row key."""
    return keyed_uniform(seed, tag, key)


#: Numbers whose draws are computed together; they differ in their last four digits only.
RUN = 10_000
_DIGITS = [(np.arange(RUN) // 10**i % 10).astype(np.uint32) for i in (3, 2, 1, 0)]
_TURNS = [(7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)]
_SINES = [np.uint32(int(abs(math.sin(i + 1)) * 2**32)) for i in range(64)]


def _md5_start(head: bytes) -> np.ndarray:
    """The first 8 bytes of the MD5 of ``head`` + '0000' to ``head`` + '9999', as unsigned numbers."""
    size = len(head) + 4
    text = head + b"0000\x80" + bytes(-(size + 9) % 64) + (8 * size).to_bytes(8, "little")
    words = list(np.frombuffer(text, "<u4"))
    for at, digit in enumerate(_DIGITS, len(head)):
        words[at // 4] = words[at // 4] + (digit << np.uint32(at % 4 * 8))
    state = [np.full(RUN, x, np.uint32) for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)]
    with np.errstate(over="ignore"):  # MD5 adds modulo 2^32
        for block in range(0, len(words), 16):
            a, b, c, d = state
            for i in range(64):
                if i < 16:
                    mixed, word = d ^ (b & (c ^ d)), i
                elif i < 32:
                    mixed, word = c ^ (d & (b ^ c)), (5 * i + 1) % 16
                elif i < 48:
                    mixed, word = b ^ c ^ d, (3 * i + 5) % 16
                else:
                    mixed, word = c ^ (b | ~d), 7 * i % 16
                mixed += a
                mixed += words[block + word] + _SINES[i]
                turn = np.uint32(_TURNS[i // 16][i % 4])
                high = mixed << turn
                mixed >>= np.uint32(32) - turn
                mixed |= high
                mixed += b
                a, b, c, d = d, mixed, b, c
            state = [x + y for x, y in zip(state, (a, b, c, d))]
    return state[0].byteswap().astype(np.uint64) << np.uint64(32) | state[1].byteswap()


def numbered_uniforms(text: str, first: int, count: int) -> np.ndarray:
    """The draws of ``text:i`` for ``count`` numbers i from ``first``, a multiple of ``RUN``; at most ``RUN`` of them.

    They equal ``uniform_of_text``, at a fraction of its time where whole runs of numbers are drawn.
    """
    if first:
        start = _md5_start(f"{text}:{first // RUN}".encode())[:count]
    else:  # numbers of fewer digits
        digests = b"".join(hashlib.md5(f"{text}:{i}".encode()).digest()[:8] for i in range(count))
        start = np.frombuffer(digests, ">u8").astype(np.uint64)
    return ((start >> np.uint64(12)).astype(float) + 0.5) / _TWO_POW_52
