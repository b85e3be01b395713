"""Streaming source for CSV files in a landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators.parsing import parse_lines

# By default, a file stream ignores new files over a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Spark's placeholder for an empty partition value in a directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CsvFolder:
    """A directory of trip exports, scanned recursively.

    An export is either a text file or, when too large for one task, a ``file_name=<name>``
    directory of part files written by Spark. Lines are LF-delimited and fields map by position.

    Attributes:
        path: The directory. Files must appear atomically, for example by being moved into it.
        max_files_per_read: Maximum number of files per micro-batch.
    """

    path: str
    max_files_per_read: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        if self.max_files_per_read:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_read)
        lines = reader.text(self.path, lineSep="\n")
        return lines.selectExpr(
            f"{_export_name_expr()} AS file_name", "value AS line_text"
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines).selectExpr(
            "*", "CAST(NULL AS TIMESTAMP_NTZ) AS batch_start"
        )

    def slice_limit(self, spark: SparkSession) -> None:
        """Return None to disable slicing, since files have no arrival order."""


def _export_name_expr() -> str:
    """Build a SQL expression that extracts a line's export name from its file URI."""
    parent_dir = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    partition_value = _unescape(
        _unescape(f"substring({parent_dir}, length('file_name=') + 1)")
    )
    basename = _unescape("substring_index(_metadata.file_path, '/', -1)")
    return (
        f"CASE WHEN {parent_dir} = 'file_name={_HIVE_DEFAULT_PARTITION}' THEN '' "
        f"WHEN startswith({parent_dir}, 'file_name=') THEN {partition_value} ELSE {basename} END"
    )


def _unescape(expr: str) -> str:
    return f"IF(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"
