"""Tables that store their schema alongside the data and enforce it on write."""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from cubemill.folders import Folder

_DEFINITION_FILE = "_table.json"


def stored_types(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Return the schema of the table at ``path``, or None if the table does not exist."""
    folder = Folder(spark, path)
    if not folder.holds(_DEFINITION_FILE):
        return None
    return json.loads(folder.read_text(_DEFINITION_FILE))["columns"]


class DeclaredTable:
    """A table with a declared schema. Opening it creates it if needed and keeps existing rows.

    Args:
        spark: The Spark session.
        path: The table's folder.
        types: Column names and types. Must match the stored schema if the table exists.
        optional: Columns that are filled with null when missing from the input.
        meaning: Any other semantics that must match for existing and new rows to be compatible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        *,
        optional: Collection[str] = (),
        meaning: str = "",
    ):
        self.spark = spark
        self.types = dict(types)
        self._optional = frozenset(optional)
        self._folder = Folder(spark, path)
        definition = {"columns": self.types, "meaning": meaning}
        if not self._folder.holds(_DEFINITION_FILE):
            self._folder.write_text(_DEFINITION_FILE, json.dumps(definition))
        elif (
            stored := json.loads(self._folder.read_text(_DEFINITION_FILE))
        ) != definition:
            raise ValueError(f"{self.path} holds a different table: {stored}")

    @property
    def path(self) -> str:
        return self._folder.path

    def _own_columns(self, df: DataFrame) -> DataFrame:
        missing_columns = self._optional and self._optional.difference(df.columns)
        return df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_columns else name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )
