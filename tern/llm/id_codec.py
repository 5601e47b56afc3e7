"""Lossless compression of token ids: a range coder driven by predictions from the last two ids.

Ids are cut into blocks.  Every block starts afresh from the tables at the head of the
data and has its own checksum, so any block can be read alone.  All blocks of a
call advance together, one id of every block at a time, which lets numpy do
each step for hundreds of blocks at once.

For every id the model mixes three predictions: the id that most often follows the
two ids before it (order 2), the one that most often follows the id before it
(order 1), and how common each id is (order 0).  The surer of the two guesses counts.
How sure it is picks one of eight tables of frequencies, for "as guessed" and for every id.
All tables are counted before coding, so a step only looks them up.  The coder is the range variant of
asymmetric numeral systems, which codes from the last id to the first and decodes forwards.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x4B4D4356
MAX_BLOCK_IDS = 8192
BLOCKS_AT_ONCE = 1024
_SLOTS = 1 << 16
#: A guess is kept as its id in so many bits, and above them how sure it is.
_ID_BITS = 18
MOST_KINDS = 1 << _ID_BITS
_ID = MOST_KINDS - 1
#: Shares of right guesses from which a guess is one step surer; below the first, or seen less often than this, there is none.
_SURER_FROM = np.array([0.06, 0.12, 0.25, 0.4, 0.6, 0.8, 0.95])
_LEAST_SEEN = 4
_CLASSES = len(_SURER_FROM) + 1
#: States of the coder stay between these powers of two; what is above leaves in words of 32 bits.
_LOW_BITS, _HIGH_BITS = 31, 63
_WORD = np.uint64(32)


def _slots(older: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where the guess after two ids is kept."""
    return (last * 40503 + older * 30011) & (_SLOTS - 1)


def _guesses(slots: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """For each slot its commonest id and, above ``_ID_BITS``, how sure that guess is."""
    pairs, counts = np.unique(slots << _ID_BITS | ids, return_counts=True)
    often = counts >= _LEAST_SEEN
    pairs, counts = pairs[often], counts[often]
    order = np.argsort(counts, kind="stable")
    pairs, counts = pairs[order], counts[order]
    slot = pairs >> _ID_BITS
    sure = np.digitize(counts / np.bincount(slots, minlength=size)[slot], _SURER_FROM)
    table = np.zeros(size, np.int32)
    table[slot] = np.where(sure > 0, sure << _ID_BITS | pairs & _ID, 0)
    return table


def _parts(counts: np.ndarray, bits: int) -> np.ndarray:
    """The part of each symbol on its class's scale of ``bits``; symbols that never occur have none."""
    occurs = counts > 0
    sizes = occurs + counts * ((1 << bits) - occurs.sum(1, keepdims=True)) // counts.sum(1, keepdims=True)
    sizes[:, -1] += (1 << bits) - sizes.sum(1)
    return sizes.ravel()


def _scale_bits(kinds: int) -> int:
    return max(12, kinds.bit_length() + 3)


def _steps(count: int) -> int:
    return min(MAX_BLOCK_IDS, max(1024, -(-count // BLOCKS_AT_ONCE)))


def encode(ids: np.ndarray) -> bytes:
    """``ids``, of at most ``MOST_KINDS`` kinds, as a header, the tables that all blocks start from, a table of blocks and their words.

    The blocks hold each id's place among those that occur, which keeps the tables small.
    """
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    known = np.flatnonzero(counts)
    if len(known) > MOST_KINDS:
        raise ValueError(f"more than {MOST_KINDS} kinds of ids")
    lookup = np.zeros(len(counts), np.int64)
    lookup[known] = np.arange(len(known))
    steps, kinds = _steps(len(ids)), len(known)
    blocks = -(-len(ids) // steps)
    places = np.zeros((blocks, steps), np.int64)
    places.ravel()[: len(ids)] = lookup[ids]
    last, slots = np.zeros_like(places), np.zeros_like(places)
    last[:, 1:] = places[:, :-1]
    slots[:, 1:] = _slots(last[:, :-1], last[:, 1:])
    places, last, slots = places.ravel(), last.ravel(), slots.ravel()
    after_two, after_one = _guesses(slots, places, _SLOTS), _guesses(last, places, kinds)
    guess = np.maximum(after_two[slots], after_one[last])
    del last, slots
    # The last symbol of each class stands for "as guessed".
    symbols = (guess >> _ID_BITS) * (kinds + 1) + np.where(guess & _ID == places, kinds, places)
    counts = np.bincount(symbols, minlength=_CLASSES * (kinds + 1)).reshape(_CLASSES, kinds + 1)
    counts[:, -1] = np.maximum(counts[:, -1], 1)
    sizes = _parts(counts, _scale_bits(kinds))
    header, bodies = [], []
    for first in range(0, blocks, BLOCKS_AT_ONCE):
        rows = symbols[first * steps : (first + BLOCKS_AT_ONCE) * steps].reshape(-1, steps)
        words, begins = _encode_rows(rows, sizes, _scale_bits(kinds))
        for row, begin in enumerate(begins.tolist(), first):
            own, body = ids[row * steps : (row + 1) * steps].astype("<u4"), words[row - first, begin:]
            header.append((len(own), len(body), zlib.crc32(own)))
            bodies.append(body.astype("<u4").tobytes())
    tables = np.concatenate([np.diff(known, prepend=0), sizes, after_one, after_two]).astype("<u4")
    # The first bytes of all numbers, then the second ones and so on: like bytes compress better together.
    tables = zlib.compress(tables.view(np.uint8).reshape(-1, 4).T.tobytes())
    head = np.array([MAGIC, kinds, len(tables), blocks], "<u4").tobytes()
    return head + tables + np.array(header, "<u4").reshape(-1, 3).tobytes() + b"".join(bodies)


def _encode_rows(symbols: np.ndarray, sizes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of each row, which fill it from its end, and where they begin."""
    blocks, steps = symbols.shape
    starts = ((np.cumsum(sizes) - sizes) & ((1 << bits) - 1)).astype(np.uint64)
    sizes, scale, full = sizes.astype(np.uint64), np.uint64(bits), np.uint64(_HIGH_BITS - bits)
    room = steps + 2
    words, begins = np.zeros(blocks * room, np.uint32), np.arange(1, blocks + 1) * room
    state = np.full(blocks, 1 << _LOW_BITS, np.uint64)

    def put(at: np.ndarray) -> None:
        begins[at] -= 1
        own = state[at]
        words[begins[at]] = own.astype(np.uint32)
        state[at] = own >> _WORD

    for own in np.ascontiguousarray(symbols.T)[::-1]:
        size = sizes.take(own)
        put(np.flatnonzero(state >> full >= size))
        whole = state // size
        state += whole * ((np.uint64(1) << scale) - size) + starts.take(own)
    every = np.arange(blocks)
    put(every)
    put(every)
    return words.reshape(blocks, room), begins - every * room


def decode(data: bytes, only: int | None = None) -> np.ndarray:
    """The ids in ``data``, or those of the block ``only``; a damaged block raises ``ValueError``."""
    magic, kinds, size, blocks = np.frombuffer(data, "<u4", 4).tolist()
    if magic != MAGIC:
        raise ValueError("not a file of coded ids")
    tables = np.frombuffer(zlib.decompress(data[16 : 16 + size]), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    known, sizes, after_one, after_two = np.split(tables, np.cumsum([kinds, _CLASSES * (kinds + 1), kinds]))
    known, guesses = np.cumsum(known, dtype="<u4"), (after_two.astype(np.int64), after_one.astype(np.int64))
    header = np.frombuffer(data, "<u4", 3 * blocks, 16 + size).reshape(-1, 3).astype(np.int64)
    ends = 16 + size + 12 * blocks + 4 * np.cumsum(header[:, 1])
    wanted, found = range(blocks) if only is None else [only], []
    for first in range(0, len(wanted), BLOCKS_AT_ONCE):
        rows = list(wanted[first : first + BLOCKS_AT_ONCE])
        words = np.zeros((len(rows), header[rows, 1].max() + 1), np.uint32)
        for i, row in enumerate(rows):
            words[i, : header[row, 1]] = np.frombuffer(data, "<u4", header[row, 1], ends[row] - 4 * header[row, 1])
        ids = known[_decode_rows(words, guesses, sizes.astype(np.int64), _scale_bits(kinds), header[rows, 0].max())]
        for i, row in enumerate(rows):
            own = ids[i, : header[row, 0]]
            if zlib.crc32(own) != header[row, 2]:
                raise ValueError(f"block {row} is damaged")
            found.append(own)
    return np.concatenate(found) if found else np.zeros(0, "<u4")


def _decode_rows(words: np.ndarray, guesses: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, bits: int, steps: int) -> np.ndarray:
    blocks, room = words.shape
    after_two, after_one = guesses
    # The symbol at each point of the scales, which follow each other, and what it stands for.
    symbols, starts = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), np.cumsum(sizes) - sizes
    kinds, top = len(after_one), (1 << bits) - 1
    meant = np.tile(np.append(np.arange(kinds), -1), _CLASSES)
    state, used = words[:, 0].astype(np.int64) << 32 | words[:, 1], np.arange(blocks) * room + 2
    words, ends = words.ravel().astype(np.int64), np.arange(1, blocks + 1) * room - 1
    seen = np.zeros((steps, blocks), np.int32)
    older = last = np.zeros(blocks, np.int64)
    for step in range(steps):
        guess = np.maximum(after_two.take(_slots(older, last)), after_one.take(last))
        point = (guess >> _ID_BITS << bits) + (state & top)
        symbol = symbols.take(point)
        state = sizes.take(symbol) * (state >> bits) + point - starts.take(symbol)
        at = np.flatnonzero(state < 1 << _LOW_BITS)
        follows = used[at]
        state[at] = state[at] << 32 | words[np.minimum(follows, ends[at])]
        used[at] = follows + 1
        own = meant.take(symbol)
        older, last = last, np.where(own < 0, guess & _ID, own)
        seen[step] = last
    return np.ascontiguousarray(seen.T)
