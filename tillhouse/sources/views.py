"""Catalog views that expose tables to SQL by name. Unlike a catalog table, a view never caches a file listing."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class View:
    """A catalog view whose namespace is created, if needed, when the view is first published."""

    spark: SparkSession
    namespace: str
    namespace_location: str
    name: str

    @property
    def qualified_name(self) -> str:
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(self.name)}"

    def publish(self, query: str) -> None:
        """Create or replace the view. It is not materialized, so every read re-executes `query`."""
        location = re.sub(r"(['\\])", r"\\\1", self.namespace_location)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)} LOCATION '{location}'"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified_name} AS {query}")

    def read(self) -> DataFrame:
        return self.spark.table(self.qualified_name)


def select_parquet(
    schema: StructType, glob: str | None, partitioned: bool = False
) -> str:
    """Build a SQL query over the Parquet files under paths matching `glob`. It returns no rows if `glob` is None."""
    columns = ", ".join(
        f"CAST({_quote_identifier(field.name) if glob else 'NULL'} AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    if glob is None:
        return f"SELECT {columns} WHERE false"
    options = "" if partitioned else " WITH ('recursiveFileLookup' = 'true')"
    return f"SELECT {columns} FROM parquet.{_quote_identifier(glob)}{options}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
