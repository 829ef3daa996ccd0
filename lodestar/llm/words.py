"""Hashes and edit distance of word sequences, used inside Spark tasks."""

from __future__ import annotations

from itertools import accumulate

import numpy as np


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words joined by spaces: eight big-endian bytes a row."""
    import xxhash

    digest, joined = xxhash.xxh64_digest, b" ".join(words)
    stops = list(accumulate((len(w) + 1 for w in words), initial=-1))
    hashes = b"".join([digest(joined[i + 1:j], 42) for i, j in zip(stops, stops[size:])])
    return np.frombuffer(hashes, np.uint8).reshape(-1, 8)


_FACTOR = 0x9E3779B97F4A7C15  # odd, so that powers of it can be undone modulo 2 ** 64


def word_hashes(words: list[bytes], block: int = 20_000) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes a row; the words are not empty and hold no space."""
    text = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    return hashes_in(text, starts, starts + lengths, block).view(np.uint8).reshape(-1, 8)


def hashes_in(text: np.ndarray, starts: np.ndarray, stops: np.ndarray, block: int = 20_000) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its stop, as whole numbers; the places are in order.

    A word's hash is a polynomial in its bytes, taken from running sums over
    many words at once, and then mixed so that every bit depends on all bytes.
    """
    found = [np.zeros(0, np.uint64)]
    rising = falling = found[0]
    for at in range(0, len(starts), block):
        start, stop = starts[at:at + block], stops[at:at + block]
        here = text[start[0]:stop[-1]]
        if len(rising) < len(here):
            rising, falling = (np.multiply.accumulate(np.full(len(here) * 5 // 4, f, np.uint64))
                               for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
        sums = np.zeros(len(here) + 1, np.uint64)
        np.cumsum(here * rising[:len(here)], out=sums[1:])
        h = (sums[stop - start[0]] - sums[start - start[0]]) * falling[start - start[0]]
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            h = (h ^ h >> np.uint64(33)) * np.uint64(factor)
        found.append(h ^ h >> np.uint64(33))
    return np.concatenate(found)


# The lowest bit of each byte, so that one addition counts eight bits.
_LOWEST = np.uint64(0x0101010101010101)


def simhashes(hashes: np.ndarray, sizes: list[int]) -> np.ndarray:
    """SimHash of consecutive groups of hashes: a bit is 1 if it is set in over half of the group."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    sizes = np.asarray(sizes)
    parts = -(-sizes // 255)  # a byte counts so far
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(sizes) - sizes, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    whole = np.ascontiguousarray(hashes).view(np.uint64).ravel()
    ones, some = np.empty((len(starts), 8, 8), np.uint8), np.empty_like(whole)
    for bit in range(8):
        np.right_shift(whole, np.uint64(7 - bit), out=some)
        np.bitwise_and(some, _LOWEST, out=some)
        ones[:, :, bit] = np.add.reduceat(some, starts).view(np.uint8).reshape(-1, 8)
    ones = ones.reshape(-1, 64)
    ones = np.add.reduceat(ones, first, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(">i8").ravel().astype(np.int64)


def wide_simhashes(hashes: np.ndarray, sizes: list[int], parts: int) -> np.ndarray:
    """SimHash of ``parts`` times 64 bits, one column for each part; ``hashes`` are whole numbers."""
    found = []
    for part in range(parts):
        mixed = hashes + np.uint64(part * _FACTOR & 0xFFFFFFFFFFFFFFFF)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
        found.append(simhashes(mixed.view(np.uint8).reshape(-1, 8), sizes))
    return np.stack(found, axis=1)


def features(hashes: np.ndarray, length: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and lengths of what tells lines apart, and their number in each line of ``sizes`` words.

    The words are given by their ``hashes`` and lengths in bytes.  What
    tells lines apart are all pairs of neighbouring words and the words of over three
    letters; the last word of a line always counts, so no line is without.
    """
    last = np.cumsum(sizes, dtype=np.int64) - 1
    pairs = (hashes * np.uint64(_FACTOR) + np.roll(hashes, -1)) * np.uint64(0xD6E8FEB86659FD93)
    pairs = (pairs ^ pairs >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    used = np.stack([length > 3, np.ones(len(length), bool)], axis=1)
    used[last] = True, False
    found = np.stack([hashes, pairs ^ pairs >> np.uint64(33)], axis=1)[used]
    lengths = np.stack([length, length + np.roll(length, -1)], axis=1)[used]
    return found, lengths, np.diff(np.cumsum(used.sum(axis=1))[last], prepend=0)


def min_hashes(hashes: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """For consecutive groups of hashes, ``count`` values that two groups share the likelier the more hashes they share.

    Each is the smallest hash of the group in another order.  Features of
    under nine letters come last in all orders: they are in too many lines.
    """
    if not len(sizes):
        return np.zeros((0, count), np.int32)
    starts = np.cumsum(sizes) - sizes
    late = (lengths < 9).astype(np.uint32) << np.uint32(31)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    found = []
    for number in range(1, count + 1):
        order = short * np.uint32(_FACTOR * (2 * number + 1) >> 7 & 0xFFFFFFFF | 1)
        found.append(np.minimum.reduceat(order >> np.uint32(1) | late, starts))
    return np.stack(found, axis=1).view(np.int32)


def similar(a: str, b: str, least: float) -> bool:
    """Whether 1 - edits / longer length is at least ``least``, for two different texts."""
    return similar_pairs([(a, b)], least)[0]


def similar_pairs(pairs: list[tuple[str, str]], least: float) -> list[bool]:
    """For many pairs of different texts, whether 1 - edits / longer length is at least ``least``."""
    found, unsure, letters = [], [], 0

    def settle() -> None:
        limits = [most for _, most, _ in unsure]
        for (place, most, _), edits in zip(unsure, edit_distances([pair for _, _, pair in unsure], limits=limits)):
            found[place] = edits <= most
        unsure.clear()

    for a, b in pairs:
        most = int((1 - least) * max(len(a), len(b)) + 1e-9)
        found.append(abs(len(a) - len(b)) <= most)
        if found[-1] and not _few_words_changed(a.split(" "), b.split(" "), most):
            start = _shared(a, b)
            a, b = a[start:], b[start:]
            end = _shared(a[::-1], b[::-1])
            a, b = a[:len(a) - end], b[:len(b) - end]
            if max(len(a), len(b)) > most:
                unsure.append((len(found) - 1, most, (a, b)))
                letters += len(a) + len(b)
        if letters > 4_000_000:  # so that the cut texts do not add up
            settle()
            letters = 0
    settle()
    return found


def _few_words_changed(a: list[str], b: list[str], most: int) -> bool:
    """Whether changing, removing or adding whole words in one pass takes at most ``most`` edits."""
    i, j, edits = 0, 0, 0
    while i < len(a) and j < len(b) and edits <= most:
        if a[i] != b[j]:
            if a[i + 1:i + 2] == [b[j]]:
                edits += len(a[i]) + 1
                i += 1
            elif b[j + 1:j + 2] == [a[i]]:
                edits += len(b[j]) + 1
                j += 1
            else:
                edits += max(len(a[i]), len(b[j]))
        i += 1
        j += 1
    return edits <= most and edits + sum(len(word) + 1 for word in a[i:] + b[j:]) <= most


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance."""
    return edit_distances([(a, b)])[0]


def edit_distances(pairs: list[tuple[str, str]], block: int = 30_000, limits: list[int] | None = None) -> list[int]:
    """Levenshtein distances of many pairs, about ``block`` cells of their tables at a time.

    With ``limits``, a distance over the limit of its pair comes out as any
    number over that limit, which takes much less time.
    """
    if limits is None:
        limits = [max(len(a), len(b)) for a, b in pairs]
    found = [0] * len(pairs)
    some, size = [], 0
    for place in sorted(range(len(pairs)), key=lambda i: (limits[i], len(pairs[i][0]))):
        some.append(place)
        size = max(size, limits[place] // 2 + 1, max(map(len, pairs[place])) // 10)
        if len(some) * size >= block:
            _fill_distances(pairs, limits, some, found)
            some, size = [], 0
    if some:
        _fill_distances(pairs, limits, some, found)
    return found


def _letters(texts: list[str], lengths: np.ndarray, width: int) -> np.ndarray:
    """Code points plus one, a row for each text, filled up to ``width`` with zeros."""
    rows = np.zeros((len(texts), width), np.uint32)
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    rows[np.arange(width) < lengths[:, None]] = letters + np.uint32(1)
    return rows


def _fill_distances(pairs: list[tuple[str, str]], limits: list[int], places: list[int], found: list[int]) -> None:
    """Distances of the pairs at ``places``, all tables side by side.

    A cell (i, j) of a table lies on diagonal i - j.  A path that leaves the
    diagonals between start and end pays for each step away and back, so only
    a band as wide as the limit is filled, one antidiagonal after another.  A
    cell holds by how much its distance is below the first one over the
    limit, or zero.  ``sides`` has the latest values of every second diagonal
    and those of the others.  Texts are filled up with equal letters, which do
    not change their distance.
    """
    longer, shorter = zip(*(sorted(pairs[place], key=len, reverse=True) for place in places))
    m, n = (np.fromiter(map(len, texts), np.int64, len(texts)) for texts in (longer, shorter))
    place, over, ahead = np.array(places), np.array([limits[p] + 1 for p in places]), m - n
    slack = np.maximum(over - 1 - ahead, 0) // 2
    low, high, width = -int(slack.max()), int((ahead + slack).max()), int(m.max()) + 1
    a, b = _letters(longer, m, width), _letters(shorter, n, width)[:, ::-1]
    letter, kind = (np.min_scalar_type(int(most) + 1) for most in (max(a.max(), b.max()), over.max()))
    a, b = (np.ascontiguousarray(rows.T.astype(letter)) for rows in (a, b))
    diagonals = np.arange(low - 1, high + 2)[:, None]
    start = np.maximum(over - np.abs(diagonals), 0)
    start[[0, -1]] = 0  # outside the band
    sides = [start[side::2].astype(kind) for side in (0, 1)]
    step = 1
    while len(place):
        step += 1
        first = max(low + (step - low) % 2, 2 - step, step - 2 * width)
        last = min(high - (step - high) % 2, step - 2, 2 * width - step)
        if first <= last:
            side, at = (first - low + 1) % 2, (first - low + 1) // 2
            count = (last - first) // 2 + 1
            cells, others = sides[side][at:at + count], sides[1 - side][at + side - 1:at + side + count]
            i, j = (step + first) // 2, (step - first) // 2
            cells += (a[i - 1:i - 1 + count] == b[width - j:width - j + count]).view(np.uint8)
            for values in (others[:-1], others[1:], 1):
                np.maximum(cells, values, out=cells)
            cells -= 1
        if step % 64 == 0 or step >= 2 * width:
            # Whether a path through the latest cells can still keep the limit.
            hope = np.logical_or(*((values > np.abs(diagonals[side::2] - ahead)).any(axis=0)
                                   for side, values in enumerate(sides)))
            ended = m + n <= step
            rest = ~ended & hope
            if rest.mean() < 0.8 or step >= 2 * width:
                for k in np.flatnonzero(~rest).tolist():
                    at = int(ahead[k]) - low + 1
                    left = int(sides[at % 2][at // 2, k]) if ended[k] and at < len(diagonals) else 0
                    found[place[k]] = int(over[k]) - left
                place, over, ahead, m, n, a, b, *sides = (
                    x.compress(rest, axis=-1) for x in (place, over, ahead, m, n, a, b, *sides))
