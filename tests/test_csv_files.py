"""Test CSV directory reads and writes, and request line validation."""

import pytest

from closeout.operators.intake import parse_requests
from closeout.sources.csv_files import read_csv, read_lines, write_csv, write_lines
from tests.support import NOW, collect_multiset, make_df, settings

# Synthetic request lines, many deliberately invalid, mapped to the expected verdict and parsed fields.
LINES = {
    "007,01,open": ("OK", "007", 1, "open"),
    '" 7,""a"" ", 2 ,""': ("OK", '7,"a"', 2, None),
    "7": ("OK", "7", None, None),
    "😀" * 50: ("OK", "😀" * 50, None, None),
    '7,,"' + '""x' * 20_000 + '"': ("OK", "7", None, '"x' * 20_000),
    "   ": ("BLANK",),
    '"7" ,1': ("MALFORMED",),
    '"7"",1': ("MALFORMED",),
    "7,1,a,": ("MALFORMED",),
    '"acct_number",acct_type': ("HEADER",),
    ",1": ("BAD_NUMBER",),
    "9" * 51: ("BAD_NUMBER",),
    "7,1234567890": ("BAD_TYPE",),
    "7,-1": ("BAD_TYPE",),
    "7,1\n": ("BAD_TYPE",),
    "7,٣": ("BAD_TYPE",),
}


def test_parses_and_validates_request_lines(spark):
    lines_df = make_df(
        spark,
        "inbound_lines",
        [("f", line_no, "close", line) for line_no, line in enumerate(LINES, 2)],
    )
    parsed_df = parse_requests(lines_df).select(
        "line_text", "verdict", "acct_number", "acct_type", "status"
    )
    assert {line: tuple(fields) for line, *fields in parsed_df.collect()} == {
        line: (*expected, None, None, None)[:4] for line, expected in LINES.items()
    }


def test_preserves_line_numbers_and_order_across_file_splits(spark, tmp_path):
    files = {
        "big one+%.csv": [f"line {n} é" * (n % 4) for n in range(1, 3000)],
        "small.csv": ["head", "", "x"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\r\n".join(lines), encoding="utf-8")

    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        lines_df = read_lines(spark, tmp_path / "in", "close")
        assert collect_multiset(lines_df) == {
            (name, line_no, "close", line): 1
            for name in files
            for line_no, line in enumerate(files[name], 1)
        }
        write_lines(lines_df.repartition(5), "line_text", str(tmp_path / "out"))

    partition_dirs = sorted((tmp_path / "out").glob("file_name=*"))
    assert len(list(partition_dirs[0].glob("part-*"))) > 1
    for partition_dir, lines in zip(partition_dirs, files.values(), strict=True):
        text = "".join(
            part_file.read_text(encoding="utf-8")
            for part_file in sorted(partition_dir.glob("part-*"))
        )
        assert text.splitlines() == lines


def test_csv_round_trip_preserves_data(spark, tmp_path):
    schema = "id bigint, name string, at timestamp_ntz"
    edge_case_row = (1, ' a "b", c\\d\ne ', NOW.replace(microsecond=123456))
    df = make_df(spark, schema, [edge_case_row, (2, None, None), (3, "Жук", NOW)])
    write_csv(df, tmp_path / "out")
    assert collect_multiset(
        read_csv(spark, tmp_path / "out", schema)
    ) == collect_multiset(df)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(df, tmp_path / "out")


def test_read_csv_matches_columns_by_header_and_rejects_invalid_input(spark, tmp_path):
    schema = "acct_number string, acct_type int, status string"
    (tmp_path / "good.csv").write_text("acct_type,acct_number\n1,007\n")
    (tmp_path / "bad.csv").write_text("acct_number,acct_type\n007,one\n")
    (tmp_path / "other.csv").write_text("acct_no\n007\n")
    assert collect_multiset(read_csv(spark, tmp_path / "good.csv", schema)) == {
        ("007", 1, None): 1
    }
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_csv(spark, tmp_path / "bad.csv", schema).collect()
    with pytest.raises(ValueError, match="acct_no"):
        read_csv(spark, tmp_path / "other.csv", schema)
