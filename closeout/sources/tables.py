"""A folder of input tables, each stored as ``<name>.parquet`` (one file or a folder of files)."""

from pyspark.sql import DataFrame, SparkSession

from closeout.sources.folders import Folder, escape_glob
from closeout.sources.schemas import SCHEMAS
from closeout.sources.versions import with_version


class Tables:
    """Batch and streaming access to the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return Folder(self.spark, f"{self.folder}/{name}.parquet").exists()

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, so jobs that rewrite it preserve undeclared columns."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and read it back, tagged as input so it is not mistaken for a warehouse version."""
        with_version(df, "input").write.mode("errorifexists").parquet(
            f"{self.folder}/{name}.parquet"
        )
        return self.read_as_stored(name)

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table as a file stream, rate-limited by ``options`` such as ``maxBytesPerTrigger``."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
        # The file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")
