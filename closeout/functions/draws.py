"""Random values that depend only on a seed, a row's identity and the name of the draw.

``rand()`` changes with the partitioning and can change when a lost task is run again. A hash
gives the same rows however the work is split.
"""

from closeout.functions.sql_text import text

# Digits taken from one 64-bit hash: few enough to leave no measurable bias.
_BLOCK = 14


class RandomDraws:
    """SQL for independent draws per row, where the ``identity`` expressions tell rows apart."""

    def __init__(self, seed: int, *identity: str):
        self._source = ", ".join([f"{int(seed)}L", *identity])

    def between(self, name: str, low: int, high: int) -> str:
        """A whole number from ``low`` to ``high``, both included."""
        return f"(pmod(xxhash64({self._inputs(name)}), {high - low + 1}L) + {low})"

    def digits(self, name: str, length: str) -> str:
        """A string of ``length`` digits; empty if the length is 0 or null."""

        def block(number: int | str) -> str:
            value = f"pmod(xxhash64({self._inputs(name)}, {number}), {10**_BLOCK}L)"
            return f"lpad(string({value}), {_BLOCK}, '0')"

        length = f"int(coalesce({length}, 0))"
        # Lambdas are interpreted, so values of the usual lengths spell their blocks out instead.
        short = (
            f"WHEN {length} <= {blocks * _BLOCK} THEN concat({', '.join(map(block, range(blocks)))})"
            for blocks in (1, 2, 3)
        )
        long = f"array_join(transform(sequence(0, int({length} DIV {_BLOCK})), _n -> {block('_n')}), '')"
        return f"substring(CASE {' '.join(short)} ELSE {long} END, 1, {length})"

    def _inputs(self, name: str) -> str:
        return f"{self._source}, {text(name)}"
