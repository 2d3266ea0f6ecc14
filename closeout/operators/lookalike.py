"""Generate a synthetic account master with realistic distributions but no customer data.

The source is profiled into two tables. *Shapes* count the groups with each combination of mains,
subs and statuses, which reproduces orphans, duplicates and the heavily skewed group. *Traits* are
histograms of the other attributes, coarse enough to be anonymous: months, lengths and types of
special characters.
"""

from datetime import datetime
from itertools import accumulate, count
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from closeout.functions.codes import IS_ACTIVE, IS_CLOSED
from closeout.functions.draws import RandomDraws
from closeout.functions.sql_text import timestamp_literal, text
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.joins import lookup_join
from closeout.operators.numbering import repeat_rows, with_exclusive_prefix_sum
from closeout.sources.scratch import materialize

# Row kind, 0 to 8: account type (main, sub, other) crossed with status (active, closed, other).
_ROW_KIND_SQL = f"""CASE acct_type WHEN 1 THEN 0 WHEN 2 THEN 3 ELSE 6 END
    + CASE WHEN {IS_ACTIVE} THEN 0 WHEN {IS_CLOSED} THEN 1 ELSE 2 END AS kind"""
_KIND_COUNT_COLUMNS = [f"kind{kind}" for kind in range(9)]
_SHAPE_COLUMNS = [*_KIND_COUNT_COLUMNS, "number_length", "has_letter"]

# Status values on fewer rows than this could be free-text notes, so they are suppressed.
MIN_STATUS_ROWS = 3
# Dates after opening are profiled by splitting the account's lifetime to date into this many buckets.
LIFETIME_BUCKETS = 50
_BEFORE_OPENING, _AT_CLOSING = -1, -2
# The rows of a group share a name and address, except in groups larger than this.
HOUSEHOLD_ROWS = 20
# Special characters: quote, comma, backslash and newline. One placeholder represents all non-ASCII characters.
_SPECIAL_CHARS = '",\\\n'
_NON_ASCII_CHAR = "Ж"
_TEXT_COLUMNS = ("customer_name", "address")
_TEXT_FORMAT_SQL = "struct(int(split_part(value, ':', 1)) AS length, split_part(value, ':', 2) AS flaws)"
# Histogram values are stored as strings. Maps each attribute to the SQL that parses its value.
_ATTRIBUTE_PARSERS = {
    "acct_type": "int(value)",
    "status": "value",
    "opened": "int(value)",
    "closed": "int(value)",
    "modified": "int(value)",
    "customer_name": _TEXT_FORMAT_SQL,
    "address": _TEXT_FORMAT_SQL,
}
_WORDS = [
    f" {first}{second}"
    for first in (
        "Ba",
        "Do",
        "Fe",
        "Gu",
        "Ki",
        "Lo",
        "Mi",
        "Nu",
        "Pa",
        "Ru",
        "Se",
        "Ti",
    )
    for second in (
        "bel",
        "dan",
        "fin",
        "gor",
        "lum",
        "mar",
        "nel",
        "pir",
        "ros",
        "sul",
        "tam",
        "ven",
    )
]
# Coprime to 10, so multiplying by it permutes the numbers of any width.
_PERMUTATION_MULTIPLIER = 618_031


def profile_group_shapes(accounts: DataFrame) -> DataFrame:
    """Count the ``groups`` with each combination of row kinds and account number format."""
    # Rows with a null account number are unrelated, so each counts as its own group.
    classified = accounts.selectExpr(
        ACCT_NUMBER_COL,
        f"IF({ACCT_NUMBER_COL} IS NULL, acct_id, NULL) AS alone",
        _ROW_KIND_SQL,
    )
    kind_counts = (
        expr(f"count_if(kind = {kind}) AS {name}")
        for kind, name in enumerate(_KIND_COUNT_COLUMNS)
    )
    groups = classified.groupBy(ACCT_NUMBER_COL, "alone").agg(*kind_counts)
    shapes = groups.selectExpr(
        *_KIND_COUNT_COLUMNS,
        f"length({ACCT_NUMBER_COL}) AS number_length",
        f"{ACCT_NUMBER_COL} RLIKE '^[^0-9]' AS has_letter",
    )
    return shapes.groupBy(*_SHAPE_COLUMNS).agg(expr("count(*) AS groups"))


def build_attribute_histograms(accounts: DataFrame, now: datetime) -> DataFrame:
    """Build a histogram per attribute and row kind, with each ``value``'s exact count and sampling range."""
    stack_args = ", ".join(
        f"'{name}', {_histogram_kind_sql(name)}, string({name})"
        for name in _ATTRIBUTE_PARSERS
    )
    unpivoted = _extract_attributes(accounts, now).selectExpr(
        f"stack({len(_ATTRIBUTE_PARSERS)}, {stack_args}) AS (trait, kind, value)"
    )
    is_rare = f"trait = 'status' AND value IS NOT NULL AND count < {MIN_STATUS_ROWS}"
    anonymized_value = expr(
        f"IF({is_rare}, array('ACTIVE', 'CLOSED', 'UNKNOWN')[pmod(kind, 3)], value) AS value"
    )
    counts = unpivoted.groupBy("trait", "kind", "value").count()
    histograms = counts.groupBy("trait", "kind", anonymized_value).agg(
        expr("sum(count) AS count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("trait", "kind").orderBy("value")
    )
    return histograms.withColumn("last_draw", cumulative_count - 1).withColumn(
        "first_draw", expr("last_draw - count + 1")
    )


def generate(
    shapes: DataFrame,
    histograms: DataFrame,
    now: datetime,
    seed: int,
    scale: float = 1.0,
    avoid: DataFrame | None = None,
) -> DataFrame:
    """Generate a synthetic master with ``scale`` times as many groups, reusing no account number in ``avoid``."""
    numbered = _assign_account_numbers(
        _generate_base_rows(shapes, seed, scale), seed, avoid
    )
    return _build_account_rows(
        _sample_attributes(numbered, histograms, seed), now, seed
    )


def _extract_attributes(accounts: DataFrame, now: datetime) -> DataFrame:
    """Return the row kind and profiled attribute values of each source row."""

    def days_ago_sql(column: str) -> str:
        return f"datediff(DATE '{now.date()}', {column})"

    def lifetime_bucket_sql(column: str) -> str:
        lifetime_days = f"greatest({days_ago_sql('open_dt')} + 1, 1)"
        remaining_buckets = f"{LIFETIME_BUCKETS} * greatest({days_ago_sql(column)}, 0) DIV {lifetime_days}"
        return f"""CASE WHEN {column} < open_dt THEN {_BEFORE_OPENING}
                        WHEN {column} IS NOT NULL THEN greatest({LIFETIME_BUCKETS - 1} - {remaining_buckets}, 0) END"""

    def text_profile_sql(column: str) -> str:
        char_markers = [
            f"IF(contains({column}, {text(char)}), {text(char)}, '')"
            for char in _SPECIAL_CHARS
        ]
        char_markers.append(
            f"IF(octet_length({column}) > length({column}), '{_NON_ASCII_CHAR}', '')"
        )
        length = (
            f"IF(length({column}) < 100, length({column}), ceil(length({column}), -2))"
        )
        return f"concat({length}, ':', {', '.join(char_markers)})"

    return accounts.selectExpr(
        _ROW_KIND_SQL,
        "acct_type",
        "status",
        f"{days_ago_sql('open_dt')} DIV 30 AS opened",
        f"{lifetime_bucket_sql('closed_dt')} AS closed",
        f"IF(modify_dt = closed_dt, {_AT_CLOSING}, {lifetime_bucket_sql('modify_dt')}) AS modified",
        *(f"{text_profile_sql(name)} AS {name}" for name in _TEXT_COLUMNS),
    )


def _histogram_kind_sql(attribute: str) -> str:
    """Return SQL for the histogram's kind key. Text attributes are group-level, so all kinds share one histogram."""
    return "0" if attribute in _TEXT_COLUMNS else "kind"


def _generate_base_rows(shapes: DataFrame, seed: int, scale: float) -> DataFrame:
    """Generate one row per synthetic account, with its id, row kind and group start position.

    Offsets are computed on the shapes only. The account rows are expanded from them and never sorted.
    """
    # Stochastic rounding: a fractional group count rounds up with probability equal to the fraction.
    random_fraction = (
        f"{RandomDraws(seed, *_SHAPE_COLUMNS).between('extra group', 0, 999_999)} / 1e6"
    )
    scaled_shapes = shapes.selectExpr(
        "*", f"{' + '.join(_KIND_COUNT_COLUMNS)} AS size"
    ).selectExpr("*", f"size * floor(groups * {scale}D + {random_fraction}) AS rows")
    with_offsets, totals = materialize(
        with_exclusive_prefix_sum(scaled_shapes, "offset", "rows", *_SHAPE_COLUMNS),
        count="greatest(sum(rows), 1)",
    )
    # A stride coprime to the row count permutes the positions, spreading each shape across the id range.
    stride = next(
        candidate
        for candidate in count(_PERMUTATION_MULTIPLIER)
        if gcd(candidate, totals["count"]) == 1
    )
    upper_bounds = accumulate(
        _KIND_COUNT_COLUMNS, lambda acc, column: f"{acc} + {column}"
    )
    kind_cases = " ".join(
        f"WHEN pmod(index, size) < {bound} THEN {kind}"
        for kind, bound in enumerate(upper_bounds)
    )
    return (
        repeat_rows(with_offsets, "rows", "index")
        .withColumn("place", expr("offset + index + 1"))
        .selectExpr(
            f"pmod(place * {stride}, {totals['count']}) + 1 AS acct_id",
            "number_length",
            "has_letter",
            f"CASE {kind_cases} END AS kind",
            "place - pmod(index, size) AS first_place",
            "pmod(index, size) = 0 AS is_first",
            f"place - IF(size > {HOUSEHOLD_ROWS}, 0, pmod(index, size)) AS holder",
        )
    )


def _assign_account_numbers(
    df: DataFrame, seed: int, avoid: DataFrame | None
) -> DataFrame:
    """Assign each group a unique account number in its profiled format by permuting its start position."""
    width = "greatest(number_length - int(has_letter), length(string(first_place)))"
    modulus = f"array({', '.join(f'{10**power}L' for power in range(19))})[least({width}, 18)]"
    offset = RandomDraws(seed).between("first number", 0, 10**18)
    digits = f"lpad(string(pmod(first_place * {_PERMUTATION_MULTIPLIER} + {offset}, {modulus})), {width}, '0')"
    account_number = (
        f"CASE has_letter WHEN true THEN 'Z' WHEN false THEN '' END || {digits}"
    )
    df = df.selectExpr(
        "acct_id",
        "kind",
        "is_first",
        "holder",
        f"{account_number} AS {ACCT_NUMBER_COL}",
    )
    if avoid is None:
        return df
    generated_numbers = df.filter("is_first").select(ACCT_NUMBER_COL)
    collisions = materialize(
        generated_numbers.join(
            avoid.select(ACCT_NUMBER_COL).distinct(), ACCT_NUMBER_COL, "left_semi"
        )
    ).rows
    with_prefix = lookup_join(
        df,
        collisions.selectExpr(ACCT_NUMBER_COL, "'ZZ-' AS prefix"),
        ACCT_NUMBER_COL,
        "left",
        spread="acct_id",
    )
    return with_prefix.withColumn(
        ACCT_NUMBER_COL, expr(f"coalesce(prefix, '') || {ACCT_NUMBER_COL}")
    ).drop("prefix")


def _sample_attributes(df: DataFrame, histograms: DataFrame, seed: int) -> DataFrame:
    """Sample each row's attribute values from the histograms, weighted by frequency.

    Uses a bucketed range join with one bucket per histogram value. After an equi-join on the bucket,
    each draw is tested against two ranges on average, and a histogram at most doubles in size.
    """
    histogram_stats = (
        histograms.groupBy("trait", "kind")
        .agg(expr("sum(count)"), expr("ceil(avg(count))"))
        .collect()
    )
    sizes = {
        (attribute, kind): (total, width)
        for attribute, kind, total, width in histogram_stats
    }
    draw_exprs, bucket_widths = [], {}
    for name in _ATTRIBUTE_PARSERS:
        sizes_by_kind = zip(
            *(
                sizes.get((name, kind), (1, 1))
                for kind in range(len(_KIND_COUNT_COLUMNS))
            )
        )
        total, bucket_widths[name] = (
            f"array({', '.join(f'{size}L' for size in values)})[{_histogram_kind_sql(name)}]"
            for values in sizes_by_kind
        )
        draw = RandomDraws(
            seed, "holder" if name in _TEXT_COLUMNS else "acct_id"
        ).between(name, 0, 2**62)
        draw_exprs.append(f"{draw} % {total} AS {name}_draw")
    # Materialize the draws: whole-stage codegen would fuse them with the joins into a method too large for the JVM to compile.
    df = materialize(df.selectExpr("*", *draw_exprs)).rows
    for name, width in bucket_widths.items():
        bucketed = df.selectExpr(
            "*",
            f"{name}_draw DIV {width} AS bucket",
            f"{_histogram_kind_sql(name)} AS of_kind",
        )
        histogram = histograms.filter(f"trait = '{name}'").selectExpr(
            "kind AS of_kind",
            "first_draw",
            "last_draw",
            f"{_ATTRIBUTE_PARSERS[name]} AS {name}",
            f"explode(sequence(first_draw DIV {width}, last_draw DIV {width})) AS bucket",
        )
        candidates = lookup_join(
            bucketed, histogram, ["bucket", "of_kind"], spread="acct_id"
        )
        df = candidates.filter(f"{name}_draw BETWEEN first_draw AND last_draw").select(
            *df.columns, name
        )
    return df


def _build_account_rows(df: DataFrame, now: datetime, seed: int) -> DataFrame:
    """Convert sampled attributes into timestamps and synthetic text values."""
    row_draws = RandomDraws(seed, "acct_id")
    word_array = f"array({', '.join(map(text, _WORDS))})"

    def synthetic_text_sql(column: str) -> str:
        word_index = RandomDraws(seed, "holder", "n").between(
            column, 0, len(_WORDS) - 1
        )
        sampled_words = (
            f"transform(array(0, 1, 2), n -> {word_array}[int({word_index})])"
        )
        return f"rpad('Zz' || {column}.flaws, {column}.length, array_join({sampled_words}, '')) AS {column}"

    def bucket_timestamp_sql(bucket: str) -> str:
        return f"{timestamp_literal(now)} - INTERVAL 1 SECOND * bigint(age * (1 - ({bucket}) / {LIFETIME_BUCKETS}))"

    with_age = df.selectExpr(
        "*",
        f"(coalesce(opened, 0) + {row_draws.between('age', 1, 10**6)} / 1e6) * 30 * 86400 AS age",
        f"{row_draws.between('jitter', 0, 10**6 - 1)} / 1e6 AS jitter",
    )
    return with_age.selectExpr(
        "acct_id",
        ACCT_NUMBER_COL,
        "acct_type",
        "status",
        *map(synthetic_text_sql, _TEXT_COLUMNS),
        f"IF(opened IS NULL, NULL, {bucket_timestamp_sql('0')}) AS open_dt",
        f"{bucket_timestamp_sql('closed + jitter')} AS closed_dt",
        f"{bucket_timestamp_sql(f'IF(modified = {_AT_CLOSING}, closed, modified) + jitter')} AS modify_dt",
        f"IF(modify_dt IS NULL, NULL, 'tester' || {row_draws.between('user', 0, 99)}) AS modify_user",
    )
