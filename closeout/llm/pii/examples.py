"""Synthetic training examples for an unlabelled corpus: random values inserted between words from its texts.

A detector fitted on them learns the formats and cues below, and which hard negatives to ignore. If
annotated texts are available, add them to these examples or use them instead.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, regexp_extract, xxhash64

from closeout.functions.sql_text import text
from closeout.llm.pii.candidates import (
    CUES,
    NON_PII_CUES,
    KEY_CUES,
    PASSWORD_CUES,
    UNITS,
    iban_remainder,
    luhn_sum,
)
from closeout.sources.literals import create_literal_df

# In a format, each of these wildcards is replaced by one random character from its alphabet.
ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "&": "0123456789abcdef",
    "*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}
# Formats that are PII in any context. "!" is a Luhn check digit, and "??" the check digits of an IBAN.
UNAMBIGUOUS_FORMATS = {
    "email": [
        "~~~~~ [at] ~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~~.de",
        "~~~~## at ~~~~~ dot org",
        "~~~~ @ ~~~~~.net",
        "~~é~.~~~ñ~@~~~~~.~~",
        "~~~@~ü~~~.~~~",
        "~'~~~~~@~~~~~~~.com",
    ],
    "ip": [
        "2&&&:&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
        "2&&&:&&&::&&&&:&&",
        "fe80::&&&&:&&&&:&&&:&&&&",
        "2&&&:&&&::#",
    ],
    "card": [
        "37## ###### ####!",
        "34############!",
        "4###.####.####.###!",
        "5### #### #### ###!",
        "4###########!",
        "36## ###### ###!",
        "38###########!",
        "4###-###-###-##!",
    ],
    "phone": ["(%##) ###-####", "%##-###-####", "%##.###.####", "0% ## ## ## ##"],
    "national_id": ["1##-##-####", "5##-##-####"],
    "iban": [
        "DE?? #### #### #### #### ##",
        "ES??####################",
        "GB?? ^^^^ #### #### #### ##",
        "NO?? #### #### ###",
        "DK??##############",
        "AT?? #### #### #### ####",
        "IT?? ^### #### #### #### #### ###",
    ],
    "secret": [
        "AKIA^^^^^^^#^^^^^^^^",
        "ghp_*****************#******************",
        "sk-******#*****************",
        "xoxb-##########-************",
        "eyJ********#********.eyJ" + "*" * 40 + "." + "*" * 20 + "_" + "*" * 22,
    ],
}
# Formats that are PII only when preceded by a cue.
AMBIGUOUS_FORMATS = {
    "phone": ["%#########", "0## #######", "%## ### ###", "0###/######", "###-####"],
    "national_id": ["#########", "### ## ####"],
    "birth_date": [
        "19##-0%-1#",
        "1#.0%.19##",
        "0%/2#/200#",
        "1# April 19##",
        "July 2#, 19##",
        "%. Mai 200#",
    ],
    "secret": [
        "&&&&&#&&&&&&&&&&&&",
        "&&&&&#" + "&" * 26,
        "&&&&&#" + "&" * 34,
        "*****#*******",
        "****#" + "*" * 24,
        "******#***/**********+*********=",
        "***#******************==",
        "****#***.******.***************",
    ],
}
# Formats of passwords, and of ordinary words, which count as passwords only when assigned as one.
PASSWORD_FORMATS = [
    "~~~~~#",
    "~~~~~~##$",
    "^~~~@~~##",
    "**#*****",
    "~~~~-~~~~~-~~~~",
    "######",
    "~~~~~_~~~~~_20##",
]
WORD_FORMATS = ["~~~~", "~~~~~~~~", "~" * 22]
PLACEHOLDER_FORMATS = ["${^^^^^^}", "<~~~~~~~~>", "null", "False"]
# Hard negatives that resemble PII: versions, times, amounts, product codes and identifiers in code.
NON_PII_FORMATS = [
    "#.##.%###.###",
    "1#:2#:3#",
    "abc::def",
    "978-#-###-#####-#",
    "1############",
    "9### #### #### ####",
    "19## 19## 20## 20##",
    "4#############",
    "## ### ###",
    "###.####",
    "+#.##",
    "+## ###",
    "XQ00 #### #### ####",
    "XQ00 #### #### #### #### ##",
    "XQ00################",
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "~~~~~~_~~~~~_v#",
    "~~~~~-~~~~~~-20##",
    "~~~~~~~~~~~~##",
    "~~~~ at ~~~~~.^~~~~",
]
# Formats of URLs and file paths, which are not PII even after a cue.
PATH_FORMATS = [
    "https://~~~~~~~.org/~~~~~/20##/~~~~~~-~~~~~",
    "/~~~/~~~~~~~/v#/~~~~~~.~~~",
    "~~~~~~~_20##.~~~~~.pdf",
]
# Separators between a cue and its value.
ASSIGNMENT_SEPARATORS = [": ", "=", ' = "', '": "']
CUE_SEPARATORS = [" ", " is ", " no. ", *ASSIGNMENT_SEPARATORS]

_TEMPLATE_SCHEMA = "kind string, format string, cues array<string>, links array<string>, units array<string>, closer string"
_CONTEXT_WORDS = r"^\W*((?:\p{L}{1,20}[ ,.]{1,2}){1,4})((?:\p{L}{1,20}[ ,.]{1,2}){0,3})"


def generate_synthetic_examples(
    documents: DataFrame, *, n_examples: int = 10_000, n_contexts: int = 1_000
) -> DataFrame:
    """Generate ``n_examples`` rows of ``(text, spans, family)``, with context from at most ``n_contexts`` documents.

    ``spans`` holds the ``(kind, start, end)`` of the inserted value, and is empty for a negative example.
    ``family`` is the value's format. Documents are sampled by hash and null texts are skipped. If there are no
    documents, the values are generated without context words.
    """
    spark = documents.sparkSession
    context_cols = [
        regexp_extract(col("text").cast("string"), _CONTEXT_WORDS, group)
        for group in (1, 2)
    ]
    contexts_df = documents.select(
        context_cols[0].alias("lead"), context_cols[1].alias("trail")
    ).dropna()
    sampled_rows = (
        contexts_df.orderBy(xxhash64("lead", "trail")).limit(n_contexts).collect()
    )
    contexts = [{"lead": "", "trail": ""}, *(row.asDict() for row in sampled_rows)]
    templates = _build_templates()

    def build_lookup_df(rows: list[dict], index_col: str, schema: str) -> DataFrame:
        indexed_rows = ({index_col: index} | row for index, row in enumerate(rows))
        return broadcast(
            create_literal_df(spark, f"{index_col} long, {schema}", indexed_rows)
        )

    examples_df = (
        spark.range(n_examples)
        .selectExpr(
            "id",
            f"id % {len(templates)} AS recipe",
            f"pmod(xxhash64(id), {len(contexts)}) AS context",
        )
        .join(build_lookup_df(templates, "recipe", _TEMPLATE_SCHEMA), "recipe")
        .join(
            build_lookup_df(contexts, "context", "lead string, trail string"), "context"
        )
    )
    wildcard_cases = " ".join(
        f"WHEN {text(wildcard)} THEN substr('{alphabet}', pmod(hash(id, n), {len(alphabet)}) + 1, 1)"
        for wildcard, alphabet in ALPHABETS.items()
    )
    luhn_digit = f"string(pmod(-{luhn_sum("regexp_replace(replace(drawn, '!', '0'), '[^0-9]', '')")}, 10))"
    iban_digits = f"lpad(98 - {iban_remainder("replace(drawn, '??', '00')")}, 2, '0')"
    separator = "links[pmod(hash(id, 'link'), size(links))]"
    punctuation = "array('', '.', ',')[pmod(hash(id, 'mark'), 3)]"
    segments_df = examples_df.selectExpr(
        "kind",
        "format",
        "closer",
        f"array_join(transform(split(format, ''), (sign, n) -> CASE sign {wildcard_cases} ELSE sign END), '') AS drawn",
        f"concat(lead, coalesce(concat(cues[pmod(hash(id, 'cue'), size(cues))], {separator}), '')) AS before",
        f"concat_ws(' ', {punctuation}, units[pmod(hash(id, 'unit'), size(units))], trail) AS after",
    ).selectExpr(
        "*",
        f"""CASE WHEN contains(drawn, '!') THEN replace(drawn, '!', {luhn_digit})
            WHEN contains(drawn, '??') THEN replace(drawn, '??', {iban_digits}) ELSE drawn END AS value""",
    )
    span_expr = "named_struct('kind', kind, 'start', length(before), 'end', length(before) + length(drawn))"
    spans_expr = f"IF(kind IS NULL, array(), array({span_expr})) AS spans"
    text_expr = """concat(before, value, IF(endswith(before, '"'), '"', closer), after) AS text"""
    return segments_df.selectExpr(text_expr, spans_expr, "format AS family")


def _build_templates() -> list[dict]:
    """Pair each format with the leading cues and trailing units that determine its label. None omits the word."""

    def make_template(kind: str | None, fmt: str, cues: list, **overrides) -> dict:
        return {
            "kind": kind,
            "format": fmt,
            "cues": cues,
            "links": CUE_SEPARATORS,
            "units": [None],
            "closer": "",
        } | overrides

    rare_units = [None] * 8 + UNITS
    negatives = product(NON_PII_FORMATS + PATH_FORMATS, ([None], NON_PII_CUES))
    templates = [
        make_template(None, fmt, cues, units=rare_units) for fmt, cues in negatives
    ]
    for kind, formats in UNAMBIGUOUS_FORMATS.items():
        templates += [
            make_template(kind, fmt, cues)
            for fmt, cues in product(formats, ([None], CUES[kind]))
        ]
    for kind, formats in AMBIGUOUS_FORMATS.items():
        templates += [make_template(kind, fmt, CUES[kind]) for fmt in formats * 2]
        templates += [
            make_template(None, fmt, cues)
            for fmt, cues in product(formats, ([None], NON_PII_CUES))
        ]
    verbs = [" is ", " was "]
    url_prefixes = ["postgres://admin", "https://me", "redis://"]
    non_passphrase_cues = [cue for cue in PASSWORD_CUES if cue != "passphrase"]
    return [
        *templates,
        *(
            make_template(
                "secret", fmt, PASSWORD_CUES, links=verbs + ASSIGNMENT_SEPARATORS
            )
            for fmt in PASSWORD_FORMATS
        ),
        *(
            make_template("secret", fmt, KEY_CUES, links=ASSIGNMENT_SEPARATORS)
            for fmt in PASSWORD_FORMATS[1:4]
        ),
        *(
            make_template("secret", fmt, PASSWORD_CUES, links=ASSIGNMENT_SEPARATORS)
            for fmt in WORD_FORMATS
        ),
        *(
            make_template("secret", fmt, url_prefixes, links=[":"], closer="@host")
            for fmt in PASSWORD_FORMATS[:2] + WORD_FORMATS[:2]
        ),
        *(
            make_template(
                "secret",
                " ".join(WORD_FORMATS[:2] * 2),
                ["passphrase"],
                links=separators,
            )
            for separators in (verbs, ASSIGNMENT_SEPARATORS)
        ),
        *(
            make_template(None, fmt, non_passphrase_cues, links=verbs)
            for fmt in WORD_FORMATS[:2]
        ),
        *(
            make_template(None, fmt, KEY_CUES, links=verbs + ASSIGNMENT_SEPARATORS)
            for fmt in [*WORD_FORMATS[:2], "##", "~~~~_~~~~"]
        ),
        *(
            make_template(None, fmt, CUES["secret"], links=ASSIGNMENT_SEPARATORS)
            for fmt in PLACEHOLDER_FORMATS
        ),
        *(
            make_template(None, fmt, CUES["secret"], links=[" at ", " in "])
            for fmt in PATH_FORMATS
        ),
    ]
