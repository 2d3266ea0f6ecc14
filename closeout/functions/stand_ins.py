"""Keyed, one-to-one pseudonymization of identifiers that preserves their length and format.

ASCII digits map to digits, ASCII letters map to letters of the same case, and other characters are unchanged.
A pseudonym depends only on the value and the secret, so tables are masked row by row, without a shuffle
or a lookup table, and their join keys still match.

Letters and digits pass through a Feistel network, as in the FFX mode of Bellare, Rogaway and Spies
(2010). Each round adds a digest of one half to the other: as a single integer for numeric strings, and
character by character for other values. Rounds are invertible, so pseudonyms never collide. This is
not a certified cipher, and the key derived from the secret is visible in Spark's query plan and event log.
"""

from collections.abc import Callable
from hashlib import pbkdf2_hmac
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    concat,
    concat_ws,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    shiftright,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

# Must be even so the two halves end up in their original positions.
ROUNDS = 10
# Key derivation is deliberately slow to make brute-forcing the secret expensive.
KEY_ITERATIONS = 100_000

_ALPHABETS = (digits, ascii_uppercase, ascii_lowercase)
_ALPHANUMERIC_PATTERN = "[0-9A-Za-z]"
# Each half of these numbers is far smaller than a digest, so modulo bias is negligible.
_NUMERIC_PATTERN = r"\A[0-9]{2,24}\z"


class Pseudonymizer:
    """Generates format-preserving pseudonyms keyed by a secret."""

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("The secret must not be empty")
        self._key = pbkdf2_hmac(
            "sha256", secret.encode(), b"closeout stand-ins", KEY_ITERATIONS, dklen=16
        ).hex()

    def of(self, value: Column) -> Column:
        """Pseudonymize a string column. Nulls and strings without ASCII letters or digits are unchanged."""
        format_chars = "".join(alphabet[0] * len(alphabet) for alphabet in _ALPHABETS)
        inputs = struct(
            concat(
                lit(self._key), translate(value, "".join(_ALPHABETS), format_chars)
            ).alias("key"),
            transform(
                regexp_extract_all(value, lit(_ALPHANUMERIC_PATTERN), 0), F.ascii
            ).alias("codes"),
        )
        masked = _let(
            inputs,
            lambda x: when(
                F.size(x.codes) == 1, _permute_single_char(x.codes[0], x.key)
            ).otherwise(_permute_alphanumeric(x)),
        )
        segments = zip_with(
            split(value, _ALPHANUMERIC_PATTERN),
            masked,
            lambda sep, code: concat_ws("", sep, char(code)),
        )
        is_numeric = value.rlike(_NUMERIC_PATTERN)
        return when(is_numeric, _permute_number(value, lit(self._key))).otherwise(
            array_join(segments, "")
        )


def _permute_number(value: Column, key: Column) -> Column:
    """Permute a numeric string using integer halves, which is cheaper than ``_permute_alphanumeric``."""
    length = F.length(value)
    widths = shiftright(length, 1), shiftright(length + 1, 1)

    def apply_round(halves: Column, round_index: Column) -> Column:
        digest = xxhash64(
            sha2(concat_ws(":", key, length * ROUNDS + round_index, halves.right), 256)
        )
        modulus = F.pow(10, shiftright(length + round_index % 2, 1)).cast("long")
        return struct(
            halves.right.alias("left"),
            pmod(halves.left + shiftright(digest, 1), modulus).alias("right"),
        )

    def concat_halves(halves: Column) -> Column:
        return concat(
            lpad(halves.left, widths[0], "0"), lpad(halves.right, widths[1], "0")
        )

    initial = struct(left(value, widths[0]), right(value, widths[1])).cast(
        "struct<left long, right long>"
    )
    return aggregate(lit(list(range(ROUNDS))), initial, apply_round, concat_halves)


def _permute_alphanumeric(inputs: Column) -> Column:
    """Apply the Feistel network to the alphanumeric character codes in ``inputs.codes``."""

    def apply_round(halves: Column, round_index: Column) -> Column:
        right_text = array_join(transform(halves.right, char), "")
        seed = xxhash64(sha2(concat(inputs.key, right_text, char(round_index)), 256))
        shifted = _let(
            seed,
            lambda x: transform(
                halves.left, lambda code, i: _shift_char(code, xxhash64(x, i))
            ),
        )
        return struct(halves.right.alias("left"), shifted.alias("right"))

    codes = inputs.codes
    mid = shiftright(F.size(codes), 1)
    initial = struct(
        F.slice(codes, 1, mid).alias("left"),
        F.slice(codes, mid + 1, F.size(codes)).alias("right"),
    )
    return aggregate(
        lit(list(range(ROUNDS))),
        initial,
        apply_round,
        lambda acc: concat(acc.left, acc.right),
    )


def _permute_single_char(code: Column, key: Column) -> Column:
    """Permute a single character by its keyed-hash rank in its alphabet, since it cannot be split in half."""

    def hash_char(char_code: Column) -> Column:
        return sha2(concat(key, char(char_code)), 256)

    start, size = _get_alphabet_range(code)
    lower_ranked = F.filter(
        sequence(start, start + size - 1),
        lambda other: hash_char(other) < hash_char(code),
    )
    return array(start + F.size(lower_ranked))


def _shift_char(code: Column, offset: Column) -> Column:
    start, size = _get_alphabet_range(code)
    return (start + pmod(code + shiftright(offset, 1), size)).cast("int")


def _get_alphabet_range(code: Column) -> tuple[Column, Column]:
    """Return the starting ASCII code and size of the alphabet containing ``code``."""
    is_digit = code < ord("A")
    start = when(is_digit, ord("0")).when(code < ord("a"), ord("A")).otherwise(ord("a"))
    return start, when(is_digit, len(digits)).otherwise(len(ascii_uppercase))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
