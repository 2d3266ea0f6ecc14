"""CSV folders as sources and sinks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from closeout.sources.scratch import materialize


def read_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a folder's files, non-recursively, as rows of the ``inbound_lines`` table.

    Large files are read in parallel blocks. Each line number is the position within its block plus
    the line count of preceding blocks, so no file has to go through a single task. The raw lines are
    materialized in a scratch table until the application exits.
    """
    lines = materialize(
        spark.read.text(str(folder)).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    ).rows
    block_stats = lines.groupBy("file_name", "block").agg(
        expr("count(*) AS lines"), expr("min(place) AS first_place")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = block_stats.select(
        "file_name",
        "block",
        (cumulative_lines - expr("lines + first_place - 1")).alias("shift"),
    )
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name",
        expr("place + shift AS line_no"),
        lit(feed).alias("feed"),
        "line_text",
    )


def write_lines(lines: DataFrame, column: str, folder: str) -> None:
    """Write text partitioned by ``file_name``. Reading the part files in name order preserves line order."""
    sorted_lines = lines.select("file_name", "line_no", column).orderBy(
        "file_name", "line_no"
    )
    sorted_lines.drop("line_no").write.partitionBy("file_name").text(folder)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV into a declared schema, matching columns by header and filling missing columns with null.

    Undeclared columns and values of the wrong type raise an error. Quoted fields may span lines, so
    each file is read by a single task; split large tables across many files.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    raw_df = spark.read.options(**options).csv(str(path))
    declared_schema = StructType.fromDDL(schema)
    if undeclared := set(raw_df.columns) - set(declared_schema.names):
        raise ValueError(
            f"{path} has undeclared columns: {', '.join(sorted(undeclared))}"
        )
    columns = {name: raw_df[name] for name in raw_df.columns}
    return raw_df.select(
        *(
            columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in declared_schema
        )
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV to a new folder, with a header and all fields quoted."""
    options = {
        "header": True,
        "quoteAll": True,
        "escape": '"',
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    df.write.options(**options).csv(str(folder))
