"""Validation of close requests that arrive as lines of CSV files."""

from pyspark.sql import DataFrame

from closeout.functions.csv_fields import get_csv_field, with_csv_fields
from closeout.functions.decision_table import OTHERWISE, DecisionTable

IS_REQUEST_LINE = "feed = 'close' AND line_no > 1"

_VALIDATION_RULES = DecisionTable(
    ["verdict"],
    ("trim(line_text) = ''", "BLANK"),
    ("fields IS NULL OR size(fields) > 3", "MALFORMED"),
    ("number_text = 'acct_number'", "HEADER"),
    ("length(number_text) NOT BETWEEN 1 AND 50", "BAD_NUMBER"),
    (r"type_text NOT RLIKE r'\A[0-9]{0,9}\z'", "BAD_TYPE"),
    (OTHERWISE, "OK"),
)


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse and validate the close feed's data lines. Typed fields are null unless ``verdict`` is OK."""
    raw_fields = with_csv_fields(lines.filter(IS_REQUEST_LINE)).selectExpr(
        "*",
        f"trim({get_csv_field(1)}) AS number_text",
        f"trim({get_csv_field(2)}) AS type_text",
        f"trim({get_csv_field(3)}) AS status_text",
    )
    return _VALIDATION_RULES.label(raw_fields).selectExpr(
        "file_name",
        "line_no",
        "verdict",
        "IF(verdict = 'OK', number_text, NULL) AS acct_number",
        "IF(verdict = 'OK' AND type_text <> '', try_cast(type_text AS INT), NULL) AS acct_type",
        "IF(verdict = 'OK' AND status_text <> '', status_text, NULL) AS status",
        "line_text",
    )


def get_accepted_requests(parsed: DataFrame) -> DataFrame:
    """Return the valid requests with their source file name and line number."""
    return parsed.filter("verdict = 'OK'").drop("verdict", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason in ``verdict``."""
    return parsed.filter("verdict <> 'OK'").select(
        "file_name", "line_no", "line_text", "verdict"
    )
