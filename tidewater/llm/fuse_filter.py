"""Binary fuse filters: small static sets of 64-bit keys that answer "perhaps" or "no".

A key is kept as one byte spread over three slots of a table, about nine bits a key in
all.  A key that was put in is always found; another is found once in 256 times.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QII")  # seed, segment length, number of segments that a first slot can lie in


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _slots(mixed: np.ndarray, segment: int, first: int) -> np.ndarray:
    """Three slots of each key, in three segments that follow each other."""
    start = ((mixed >> np.uint64(32)) * np.uint64(first * segment)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    return np.stack([
        start,
        (start + np.uint64(segment)) ^ ((mixed >> np.uint64(18)) & inside),
        (start + np.uint64(2 * segment)) ^ (mixed & inside),
    ]).astype(np.int64)


def _mark(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """The filter of an array of unsigned 64-bit keys; repeats count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    segment = 1 << int(np.log(max(n, 2)) / np.log(3.33) + 2.25)
    spare = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    first = max(1, -(-int(n * spare) // segment) - 2)
    for seed in range(1, 200):
        mixed = _mixed(keys, seed * 0x9E3779B97F4A7C15 % 2**64)
        slots = _slots(mixed, segment, first)
        size = (first + 2) * segment
        # A slot that one key alone uses settles that key; take such keys out, round by round.
        users = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        for row in slots:
            np.add.at(owner, row, np.arange(n))
        rounds, left = [], n
        single = np.flatnonzero(users == 1)
        while len(single):
            key, at = np.unique(owner[single], return_index=True)
            rounds.append((key, single[at]))
            left -= len(key)
            touched = slots[:, key]
            for row in touched:
                np.subtract.at(users, row, 1)
                np.subtract.at(owner, row, key)
            single = np.unique(touched)
            single = single[users[single] == 1]
        if not left:
            table = np.zeros(size, np.uint8)
            for key, slot in reversed(rounds):
                table[slot] = 0
                table[slot] = _mark(mixed[key]) ^ np.bitwise_xor.reduce(table[slots[:, key]], axis=0)
            return _HEAD.pack(seed, segment, first) + table.tobytes()
        segment, first = (segment, first + 1) if seed % 8 == 0 else (segment, first)
    raise RuntimeError("no arrangement of the keys was found")


def may_contain(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter."""
    seed, segment, first = _HEAD.unpack_from(filter_)
    table = np.frombuffer(filter_, np.uint8, offset=_HEAD.size)
    mixed = _mixed(keys.astype(np.uint64), seed * 0x9E3779B97F4A7C15 % 2**64)
    return np.bitwise_xor.reduce(table[_slots(mixed, segment, first)], axis=0) == _mark(mixed)
