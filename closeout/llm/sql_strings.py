"""Spark SQL expression builders for character-level string operations without Python UDFs.

Spark needs a linear scan to find the n-th character of a string. UTF-32 is fixed-width, so code that
needs repeated random access into a long text uses that encoding.
"""


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_utf32(text: str) -> str:
    """Return SQL that encodes a string as UTF-32, four bytes per code point."""
    return f"encode({text}, 'UTF-32')"


def utf32_slice(encoded: str, start: str | int, length: str | int) -> str:
    """Return SQL that slices a UTF-32 value by code point. ``start`` is 0-based and must be non-negative."""
    return f"substr({encoded}, 4 * ({start}) + 1, 4 * ({length}))"


def from_utf32(encoded: str) -> str:
    """Return SQL that reverses ``to_utf32``. A space is prepended so a leading U+FEFF is not read as a BOM."""
    return f"substr(decode(concat(X'00000020', {encoded}), 'UTF-32'), 2)"


def common_prefix_length(first: str, second: str) -> str:
    """Return SQL for the length, in code points, of the longest common prefix of two strings."""
    prefixes_match = f"same + step <= length({first}) AND left({first}, same + step) = left({second}, same + step)"
    return _bisect(f"length({first})", prefixes_match)


def within_edit_distance(
    first: str, second: str, max_edits: int, threshold_expr: str | None = None
) -> str:
    """Return SQL testing that the Levenshtein distance is at most ``max_edits``, or a lower ``threshold_expr``.

    Implements Myers' bit-parallel edit distance in Hyyrö's banded form ("A bit-vector algorithm for
    computing Levenshtein and Damerau edit distances", 2003). A column of the distance matrix is stored as
    two bit vectors, ``up`` and ``down``, marking its positive and negative deltas on the diagonals within
    ``max_edits`` of the main one. The score tracks the diagonal ending in the last cell and never decreases,
    so evaluation short-circuits once it exceeds ``max_edits``. The common prefix is skipped by binary search.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    upper_rows_mask = 2**max_edits - 1
    # Pad both ends of the first string with an invalid code point so the band always stays in bounds.
    padding = f"X'{'FF' * 4 * max_edits}'"
    inputs = (
        f"named_struct('rows', concat({padding}, {to_utf32(first)}, {padding}), 'columns', {to_utf32(second)}, "
        f"'width', length({second}), 'gap', length({first}) - length({second}))"
    )
    slices_match = f"{utf32_slice('s.rows', f'same + {max_edits}', 'step')} = {utf32_slice('s.columns', 'same', 'step')}"
    prefix_length = _bisect("s.width", f"same + step < s.width AND {slices_match}")

    match_bits = (
        f"IF({utf32_slice('s.rows', f'j + {bit}', 1)} = letter, {1 << bit}L, 0L)"
        for bit in range(2 * max_edits + 1)
    )
    match_mask = let("letter", utf32_slice("s.columns", "j", 1), " | ".join(match_bits))
    diagonal_zero = let(
        "matches", match_mask, "(((matches & c.up) + c.up) ^ c.up) | matches | c.down"
    )
    horizontal_pos = "(c.down | ~(level | c.up))"
    horizontal_neg = "(level & c.up)"
    next_column = f"""named_struct(
        'up', ({horizontal_neg} | ~(shiftright(level, 1) | {horizontal_pos})) & {band_mask}L,
        'down', shiftright(level, 1) & {horizontal_pos} & {band_mask}L,
        'score', c.score + 1 - int(shiftright(level, {max_edits} + s.gap) & 1))"""
    distance = f"""aggregate(
        sequence({prefix_length}, s.width - 1),
        named_struct('up', {band_mask - upper_rows_mask}L, 'down', {upper_rows_mask}L, 'score', abs(s.gap)),
        (c, j) -> IF(c.score > {max_edits}, c, {let("level", diagonal_zero, next_column)})).score"""
    threshold = threshold_expr or max_edits
    return let(
        "s",
        inputs,
        f"abs(s.gap) <= {threshold} AND (s.width = 0 OR {distance} <= {threshold})",
    )


def _bisect(upper_bound: str, predicate: str) -> str:
    """Return SQL that binary-searches for the largest ``same + step``, up to ``upper_bound``, meeting ``predicate``.

    The predicate must also hold for all smaller values.
    """
    steps = f"transform(sequence(int(log2({upper_bound} + 1)), 0, -1), power -> shiftleft(1, power))"
    return f"aggregate({steps}, 0, (same, step) -> IF({predicate}, same + step, same))"
