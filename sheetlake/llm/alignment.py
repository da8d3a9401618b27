"""Edit distance of two word sequences within a band around the diagonal.

The differences between neighbouring cells of the alignment table are kept as the bits of
a few integers, so one step handles a whole column of the band.
"""

from __future__ import annotations

from collections.abc import Sequence


def band_distance(a: Sequence[int], b: Sequence[int], most: int) -> int | None:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; None if over ``most``."""
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    last = 0
    while last < end - start and a[-1 - last] == b[-1 - last]:
        last += 1
    a, b = a[start:len(a) - last], b[start:len(b) - last]
    m, n = len(a), len(b)
    if abs(m - n) > most:
        return None
    if not m or not n:
        return max(m, n)
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    # Bit t of column j stands for row j - most + t; rows above the table match nothing.
    width = 2 * most + 1
    full = (1 << width) - 1
    up, down = full ^ ((1 << most) - 1), 0  # cells that are one more or one less than those above
    distance = min(m, most)
    for j in range(1, n + 1):
        shift = j - most - 1
        match = places.get(b[j - 1], 0)
        match = (match >> shift if shift >= 0 else match << -shift) & full
        same = ((((match & up) + up) ^ up) | match | down) & full  # equal to the cell up and left
        right_up, right_down = (down | ~(same | up)) & full, same & up
        if j <= m - most:  # follow the band's lower edge, on which the distance never falls
            distance += not same >> (width - 1)
            if distance > 2 * most + n - m:
                return None
        else:  # then the last row
            t = m - j + most
            distance += (right_up >> t & 1) - (right_down >> t & 1)
        up, down = (right_down | ~(same >> 1 | right_up)) & full, same >> 1 & right_up
    return distance if distance <= most else None
