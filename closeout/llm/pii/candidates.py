"""Regexes that generate candidate PII spans, and the features used by the tree model to classify them.

Every pattern runs in linear time and constant stack space on any input: quantifiers are possessive or bounded,
and a match cannot start in the middle of a run that has already failed to match.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from closeout.functions.sql_text import text
from closeout.llm.sql_strings import let

CONTEXT_BEFORE = 32
CONTEXT_AFTER = 12

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
PASSWORD_CUES = [
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "passcode",
    "passwort",
    "kennwort",
    "mot de passe",
    "contraseña",
]
KEY_CUES = [
    "secret",
    "token",
    "key",
    "apikey",
    "bearer",
    "authorization",
    "credential",
    "schlüssel",
    "clé",
    "clave",
]
CUES = {
    "email": ["email", "mail", "contact", "write", "courriel", "correo"],
    "ip": ["ip", "host", "client", "login", "server"],
    "card": ["card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"],
    "phone": [
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ],
    "national_id": ["ssn", "social security", "tax id", "passport"],
    "iban": ["iban", "account", "bank", "konto", "compte", "cuenta"],
    "birth_date": [
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "geburtsdatum",
        "naissance",
        "nacimiento",
    ],
    "secret": PASSWORD_CUES + KEY_CUES,
}
# Preceding keywords and trailing units that indicate a number or code is not PII.
NON_PII_CUES = [
    "order",
    "invoice",
    "version",
    "isbn",
    "ref",
    "total",
    "commit",
    "sha",
    "checksum",
    "published",
    "sku",
]
UNITS = ["usd", "eur", "km", "kg", "ms", "bytes", "items", "views"]


class CandidateGenerator(NamedTuple):
    """Generates the leftmost non-overlapping matches of ``pattern`` in texts that pass the ``worthwhile`` prefilter.

    A match that satisfies the ``certain`` predicate is treated as PII regardless of the model score.
    """

    kind: str
    worthwhile: str
    pattern: str
    certain: str = "false"


def _rlike(column: str, pattern: str) -> str:
    return f"{column} RLIKE {text(pattern)}"


def _count_matching_chars(pattern: str) -> str:
    return f"length(value) - length(regexp_replace(value, {text(pattern)}, ''))"


_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IS_IPV4_ADDRESS = _rlike("value", rf"^(?:{_OCTET}\.){{3}}{_OCTET}$")
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_AT = r"(?: ?[\[(]at[\])] ?| at | AT | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot | DOT )"
_HAS_OBFUSCATED_EMAIL = " OR ".join(
    f"contains(text, {text(marker)})"
    for marker in ("at]", "at)", "dot]", "dot)", " dot ", " DOT ", " @ ")
)
_UNICODE_EMAIL_LOCAL_CHAR = r"[\p{L}\p{M}\p{N}._%+-]"
_UNICODE_DOMAIN_LABEL = r"[\p{L}\p{M}\p{N}-]++"
_UNICODE_EMAIL = rf"(?<!{_UNICODE_EMAIL_LOCAL_CHAR}'?){_UNICODE_EMAIL_LOCAL_CHAR}++(?:'{_UNICODE_EMAIL_LOCAL_CHAR}++)*+@{_UNICODE_DOMAIN_LABEL}(?:\.{_UNICODE_DOMAIN_LABEL})++"

_DAY = r"[0-9]{1,2}+(?:st|nd|rd|th|er|\.)?"
_WRITTEN_DATE = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{_DAY}(?: of| de)?[ -]\p{{L}}{{3,10}}+\.?|\p{{Lu}}\p{{L}}{{2,9}}+\.? {_DAY})"
    r",?(?: de)?[ -](?:19|20)[0-9]{2}\b"
)

# Match the whole token, including dots and base64 characters, so that no part of it is left unredacted.
_TOKEN_CHAR = r"[\w+/-]"
_TOKEN = (
    rf"{_TOKEN_CHAR}(?<!{_TOKEN_CHAR}.)(?=(?:\.?{_TOKEN_CHAR}){{11}})(?<!{_TOKEN_CHAR}\..)(?=(?:\.?[A-Za-z_+/-])*+\.?[0-9])"
    rf"{_TOKEN_CHAR}*+(?:\.{_TOKEN_CHAR}++)*+={{0,2}}"
)
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]++(?:@[^\s/@]++(?=@))*+(?=@)"
_QUOTE = """["']"""
_ASSIGNMENT_OPERATOR = f"{_QUOTE}?(?: ?[:=] {{0,2}}| is:? | was )"
_CREDENTIAL_PREFIX = rf"(?iu:{'|'.join(CUES['secret'])}){_ASSIGNMENT_OPERATOR}"
_HAS_CREDENTIAL_PREFIX = _rlike("text", rf"(?:[:=]|s )(?<={_CREDENTIAL_PREFIX})")
_UNQUOTED_VALUE = r"(?:[^\s.,;]|[.,;](?=\S))++"
_CREDENTIAL = (
    rf"""(?<=[:= "'])(?<={_CREDENTIAL_PREFIX}{_QUOTE}?)(?:(?<=")[^"\n]++|(?<=')[^'\n]++"""
    rf"|(?!{_QUOTE})(?:(?<=(?i:phrase){_ASSIGNMENT_OPERATOR}){_UNQUOTED_VALUE}(?: {_UNQUOTED_VALUE})*+|{_UNQUOTED_VALUE}))"
)

GENERATORS = [
    CandidateGenerator(
        "email",
        "contains(text, '@')",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _IS_IPV4_ADDRESS,
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        "length(digits) BETWEEN 16 AND 19 AND passes_luhn",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) BETWEEN 8 AND 15",
    ),
    CandidateGenerator(
        "email",
        _HAS_OBFUSCATED_EMAIL,
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}{_DOMAIN_LABEL}(?:(?:\.|{_DOT}){_DOMAIN_LABEL})++(?!{_AT})",
    ),
    CandidateGenerator(
        "ip",
        "contains(text, ':')",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?<!\w.)[0-9]{3}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})\b",
    ),
    CandidateGenerator(
        "phone", "has_digit", r"[(0-9](?<![\w+].)[0-9]{1,4}\)?(?:[ ./-]?[0-9]){5,12}\b"
    ),
    CandidateGenerator(
        "national_id",
        "has_digit",
        r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "iban",
        "has_digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "birth_date",
        "has_digit",
        r"[0-9](?<![\w./-].)[0-9]{0,3}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+\b(?!\.[0-9])",
    ),
    CandidateGenerator("secret", "has_digit", _TOKEN),
    CandidateGenerator("secret", _HAS_CREDENTIAL_PREFIX, _CREDENTIAL),
    CandidateGenerator(
        "secret", "contains(text, '@') AND contains(text, '://')", _URL_PASSWORD
    ),
    CandidateGenerator("email", "contains(text, '@')", _UNICODE_EMAIL),
    CandidateGenerator(
        "birth_date",
        "has_digit AND (contains(text, '19') OR contains(text, '20'))",
        _WRITTEN_DATE,
    ),
]
KINDS = list(dict.fromkeys(generator.kind for generator in GENERATORS))


def _preceded_by_cue(cues: list[str]) -> str:
    return _rlike(
        "lower(before)", rf"(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})[^0-9]*$"
    )


def _case_by_generator(values: list[str]) -> str:
    return f"CASE generator {' '.join(f'WHEN {index} THEN {value}' for index, value in enumerate(values))} END"


def luhn_sum(digits: str) -> str:
    """Return SQL for the Luhn checksum of a digit string, which is a multiple of 10 for a valid card number."""
    doubled = "translate(digit, '12345678', '24681357')"
    terms = f"transform(split(reverse({digits}), ''), (digit, n) -> IF(n % 2 = 0, digit, {doubled}))"
    return f"aggregate({terms}, 0, (total, term) -> total + int(term))"


def iban_remainder(iban: str) -> str:
    """Return SQL for the mod-97 checksum, which is 1 for a valid IBAN."""
    characters = f"split(replace(concat(substr({iban}, 5), left({iban}, 4)), ' '), '')"
    return f"aggregate({characters}, 0, (rest, sign) -> int(concat(rest, conv(sign, 36, 10))) % 97)"


FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in KINDS},
    "size": "length(value)",
    "n_digits": "length(digits)",
    "n_capitals": _count_matching_chars("[A-Z]"),
    "n_separators": _count_matching_chars("[^A-Za-z0-9]"),
    "n_switches": f"regexp_count(value, {text('[0-9](?=[A-Za-z])|[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])')})",
    "is_hex": _rlike("value", "^[0-9a-f-]++$"),
    "has_word": _rlike("value", "[g-z][a-z]{4}"),
    "checks_out": f"(kind = 'card' AND passes_luhn) OR (kind = 'iban' AND {iban_remainder('value')} = 1)",
    "usual_shape": f"""CASE kind
        WHEN 'email' THEN {_rlike("value", r"(?i)\S@|[\[(]at|\b(?:com|org|net|edu|gov|de|fr|es|uk|io)$")}
        WHEN 'ip' THEN {_rlike("value", "^(?=.*::|(?:[^:]*+:){7})[0-9A-Fa-f]{4}:")}
        WHEN 'card' THEN {_rlike("value", "^[3-6]")}
        WHEN 'phone' THEN {_rlike("value", r"^(?:\(?[2-9]\d\d(?:\) ?|[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4})$")}
        WHEN 'national_id' THEN {_rlike("value", r"^[0-8]\d\d-\d\d-\d{4}$")}
        WHEN 'secret' THEN {_rlike("value", r"^[sp]k[_-]|\b(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abp]-|eyJ)")}
        ELSE false END""",
    "announced": f"CASE kind {' '.join(f'WHEN {text(kind)} THEN {_preceded_by_cue(CUES[kind])}' for kind in KINDS)} END",
    "is_password": f"""{_rlike("lower(before)", f"(?:{'|'.join(PASSWORD_CUES)}){_ASSIGNMENT_OPERATOR}{_QUOTE}?$")}
        OR (endswith(before, ':') AND startswith(after, '@'))""",
    "is_assigned": _rlike("before", f"[:=] *{_QUOTE}?$"),
    "is_plain_word": _rlike("value", r"^\p{L}\p{Ll}*+[!?]?$"),
    "is_placeholder": _rlike(
        "value", r"^(?:<.*>|\$?\{.*\}|\$[A-Z_]++|[*•]++|(?i:null|none|true|false))$"
    ),
    "announced_harmless": _preceded_by_cue(NON_PII_CUES),
    "has_unit": _rlike("lower(after)", rf"^ ?(?:%|(?:{'|'.join(UNITS)})\b)"),
    "in_longer_number": f"{_rlike('before', '[0-9][ .,:/-]?$')} OR {_rlike('after', '^[ .,:/-]?[0-9]')}",
}


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate span in ``text``, passing through the other input columns.

    Each candidate has ``generator``, ``kind``, ``value``, the ``FEATURES`` columns and a ``certain`` flag. ``number``
    is its match index within its generator, and ``gap`` is its distance in code points from the previous match.
    """
    match_exprs = [
        f"IF({generator.worthwhile}, {_extract_matches(index, generator.pattern)}, array())"
        for index, generator in enumerate(GENERATORS)
    ]
    passthrough_columns = [name for name in texts.columns if name != "text"]
    all_matches_expr = let(
        "has_digit", _rlike("text", "[0-9]"), f"concat({', '.join(match_exprs)})"
    )
    return (
        texts.selectExpr(*passthrough_columns, f"inline({all_matches_expr})")
        .withColumn(
            "kind",
            expr(
                _case_by_generator([text(generator.kind) for generator in GENERATORS])
            ),
        )
        .withColumn("digits", regexp_replace("value", "[^0-9]", ""))
        .withColumn(
            "passes_luhn",
            expr(f"length(digits) BETWEEN 13 AND 19 AND {luhn_sum('digits')} % 10 = 0"),
        )
        .withColumn(
            "certain",
            expr(_case_by_generator([generator.certain for generator in GENERATORS])),
        )
        .withColumns(
            {name: expr(f"double({feature})") for name, feature in FEATURES.items()}
        )
    )


def with_span_offsets(candidates: DataFrame, *key_columns: str) -> DataFrame:
    """Add ``start`` and ``end`` code point offsets from a running sum of gaps and sizes per text (``key_columns``)."""
    end_expr = f"sum(gap + bigint(size)) OVER (PARTITION BY {', '.join(key_columns)}, generator ORDER BY number)"
    return candidates.withColumn("end", expr(end_expr)).withColumn(
        "start", expr("`end` - bigint(size)")
    )


def _extract_matches(generator_index: int, pattern: str) -> str:
    """Return SQL for an array of match structs. Spark exposes no match offsets, so gaps come from ``split``."""
    structs_expr = f"""transform(hits, (hit, n) -> named_struct(
        'generator', {generator_index}, 'number', n, 'gap', length(gaps[n]), 'value', hit,
        'before', right(concat(IF(n > 0, hits[n - 1], ''), gaps[n]), {CONTEXT_BEFORE}),
        'after', left(concat(left(gaps[n + 1], {CONTEXT_AFTER}), coalesce(get(hits, n + 1), '')), {CONTEXT_AFTER})))"""
    with_gaps_expr = let("gaps", f"split(text, {text(pattern)})", structs_expr)
    return let(
        "hits",
        f"regexp_extract_all(text, {text(pattern)}, 0)",
        f"IF(size(hits) > 0, {with_gaps_expr}, array())",
    )
