"""SHA-256 over whole 64-byte blocks, with the state between blocks kept as a value.

``hashlib`` can copy a state but not store or send it. Here a state is eight 32-bit
words, so it can stand in a table and be resumed by any task. Every function works on
many hashes at once.
"""

from __future__ import annotations

import numpy as np


def _root_bits(power: int, count: int) -> np.ndarray:
    """The first 32 fractional bits of the ``power``-th roots of the first primes."""
    primes = [n for n in range(2, 312) if all(n % d for d in range(2, int(n ** 0.5) + 1))][:count]
    found = []
    for prime in primes:
        scaled = prime << 32 * power
        root = round(scaled ** (1 / power))
        while root ** power > scaled:
            root -= 1
        while (root + 1) ** power <= scaled:
            root += 1
        found.append(root & 0xFFFFFFFF)
    return np.array(found, np.uint32)


START = _root_bits(2, 8)
_ROUND_KEYS = _root_bits(3, 64)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x >> np.uint32(bits) | x << np.uint32(32 - bits)


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (n, 8) after one more block (n, 64) of bytes each."""
    words = list(np.ascontiguousarray(blocks).view(">u4").astype(np.uint32).T)
    for i in range(16, 64):
        near, far = words[i - 2], words[i - 15]
        words.append(words[i - 16] + (_turn(far, 7) ^ _turn(far, 18) ^ far >> np.uint32(3)) + words[i - 7]
                     + (_turn(near, 17) ^ _turn(near, 19) ^ near >> np.uint32(10)))
    a, b, c, d, e, f, g, h = states.T
    for key, word in zip(_ROUND_KEYS, words, strict=True):
        first = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ e & (f ^ g)) + key + word
        second = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return np.stack([a, b, c, d, e, f, g, h], 1) + states


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests (n, 32) of messages that were ``blocks`` (n) whole blocks long."""
    last = np.zeros((len(states), 64), np.uint8)
    last[:, 0] = 0x80
    last[:, 56:] = (blocks.astype(np.int64) * 512).astype(">u8").view(np.uint8).reshape(-1, 8)
    return np.ascontiguousarray(absorb(states, last).astype(">u4")).view(np.uint8)


_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def hex_text(digests: np.ndarray) -> np.ndarray:
    """Digests (n, 32) as lower-case text (n, 64): one whole block each."""
    return np.stack([_HEX[digests >> 4], _HEX[digests & 15]], 2).reshape(-1, 64)
