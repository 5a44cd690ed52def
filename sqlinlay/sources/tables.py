"""Input table schemas and readers, and filtering by report."""

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.sources.landing import Layout
from sqlinlay.sources.storage import Folder, literal_path

FILES_PER_BATCH = 10_000

# Landing directory metadata: the landed tables' ``layouts`` and the remaining tables' directory
# (``others``).
LANDING_MARKER_FILE = "_landed.json"

SCHEMAS = {
    "report_files": (
        "path string, report string, is_dir boolean, text string, modified_at timestamp_ntz"
    ),
    "query_files": (
        "query_path string, report string, report_dir string, query_file string, "
        "sql_text string, modified_at timestamp_ntz"
    ),
    "upload_files": "path string, content binary, uploaded_at timestamp_ntz",
    "deploy_targets": (
        "target_id bigint, report string, env string, url string, db_name string, "
        "requested_at timestamp_ntz"
    ),
    "file_events": (
        "event_id bigint, report string, path string, is_delete boolean, text string, "
        "author_id bigint, event_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "query_revisions": (
        "revision_id bigint, parent_id bigint, report string, query_path string, "
        "is_delete boolean, sql_text string, author_id bigint, committed_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "refresh_runs": (
        "run_id bigint, report string, query_path string, env string, db_name string, "
        "outcome string, duration_ms bigint, started_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "link_reviews": (
        "review_id bigint, query_path string, path string, accepted boolean, "
        "proposed_at timestamp_ntz"
    ),
    "tenant_tables": (
        "listing_id bigint, env string, db_name string, schema_name string, table_name string, "
        "column_names array<string>"
    ),
}


class UnknownReportError(LookupError):
    """Raised when the requested report does not exist in a job's input."""

    def __init__(self, report: str):
        super().__init__(f"unknown report: {report!r}")


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of input tables, each a ``<name>.parquet`` file or directory.

    Tables written by :func:`sqlinlay.plans.scans.land_tables` are read using their recorded layout.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        location = f"{self._folder_of(name)}/{name}.parquet"
        if layout := self._landed.get("layouts", {}).get(name):
            location = Folder(self.spark, location).location
            return Layout(**layout).read(self.spark, location, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(literal_path(location))

    def feed(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving Parquet files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # Use a glob so the path can be a single file; otherwise Spark only streams directories.
        glob = f"{literal_path(self._folder_of(name))}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob)

    @property
    def others(self) -> str:
        """The directory containing the tables that were not landed."""
        return self._landed.get("others") or self.folder

    @property
    def files(self) -> DataFrame:
        return self.read("report_files")

    @property
    def queries(self) -> DataFrame:
        return self.read("query_files")

    @property
    def uploads(self) -> DataFrame:
        return self.read("upload_files")

    @property
    def targets(self) -> DataFrame:
        return self.read("deploy_targets")

    @property
    def events(self) -> DataFrame:
        return self.read("file_events")

    @property
    def revisions(self) -> DataFrame:
        return self.read("query_revisions")

    @property
    def runs(self) -> DataFrame:
        return self.read("refresh_runs")

    @property
    def reviews(self) -> DataFrame:
        return self.read("link_reviews")

    @property
    def listings(self) -> DataFrame:
        return self.read("tenant_tables")

    @cached_property
    def _landed(self) -> dict:
        folder = Folder(self.spark, self.folder)
        return (
            json.loads(folder.read_text(LANDING_MARKER_FILE))
            if folder.has(LANDING_MARKER_FILE)
            else {}
        )

    def _folder_of(self, name: str) -> str:
        return self.folder if name in self._landed.get("layouts", {}) else self.others


def select_report(report: str | None, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to one report, or return them unfiltered if ``report`` is ``None``.

    Raises :class:`UnknownReportError` if none of them has any rows for that report.
    """
    if report is None:
        return list(dfs)
    filtered_dfs = [df.filter(F.col("report") == report) for df in dfs]
    if all(df.isEmpty() for df in filtered_dfs):
        raise UnknownReportError(report)
    return filtered_dfs
