"""Working copies of a data folder, so jobs can write without modifying the source data."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotemill.sources import landing, scratch, tables
from quotemill.sources.store import DatedTable, get_history_table


@dataclass(frozen=True)
class Sandbox:
    """A temporary folder in shared storage with the layout jobs expect. Rows are copied as is."""

    spark: SparkSession
    data_dir: str
    root: str

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Sandbox":
        """Create an empty sandbox for the tables in `data_dir`."""
        return cls(spark, data_dir, scratch.allocate_temp_path(spark, "sandbox"))

    def path(self, name: str) -> str:
        """Return the path of a folder in the sandbox."""
        return f"{self.root}/{name}"

    def restore_landing(self) -> str:
        """Unpack the archived files into a landing folder and return its path."""
        landing.unpack_archive(
            tables.landed_files(self.spark, self.data_dir), self.path("landing")
        )
        return self.path("landing")

    def empty_history(self) -> DatedTable:
        """Return the sandbox's history table without populating it."""
        return get_history_table(self.spark, self.path("history"))

    def restore_history(self) -> DatedTable:
        """Copy the source history into the sandbox and return the table."""
        history_table = self.empty_history()
        history_table.replace(tables.history(self.spark, self.data_dir))
        return history_table
