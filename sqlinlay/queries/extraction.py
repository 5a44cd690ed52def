"""Queries for extracting SQL from model files and building the query catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.operators import calls, catalog, layout, publishing
from sqlinlay.plans import extract, scans
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables


def discover_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the model roots in all three layouts, with their output folders and a nested flag."""
    return layout.discover_roots(Tables(spark, data_dir).files)


def assign_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model file to its outermost enclosing root, if any."""
    return layout.assign_model_files(Tables(spark, data_dir).files)


def locate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the SQL argument of each native-query call, or report why it has none."""
    return calls.locate_calls(Tables(spark, data_dir).files)


def extract_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each call as plain SQL, with its placeholders joined in the model's ``&`` syntax."""
    extracted = calls.extract_calls(Tables(spark, data_dir).files)
    return extracted.withColumn("placeholders", F.array_join("placeholders", " & "))


def classify_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify embedded statements to identify the read queries that belong in the catalog."""
    return calls.classify_statements(calls.extract_calls(Tables(spark, data_dir).files))


def audit_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model files that cannot be synced because they have zero or multiple SQL calls."""
    return calls.audit_call_counts(Tables(spark, data_dir).files)


def name_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model file's query file name and whether loose matching resolves back to it."""
    return catalog.assign_query_file_names(Tables(spark, data_dir).files)


def duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the read queries dropped by deduplication, each paired with the retained copy."""
    files = Tables(spark, data_dir).files
    return catalog.find_duplicate_calls(
        catalog.get_reads_with_root(calls.extract_calls(files), files)
    )


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query files that multiple distinct queries would be written to."""
    return catalog.name_conflicts(
        catalog.extract_catalog(Tables(spark, data_dir).files)
    )


def extract_catalog(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Run the extract job and return each root's distinct read queries with their names."""
    files = Tables(spark, data_dir).files
    return extract.extract_catalog(files, Store.temporary(spark), report).read(
        "catalog"
    )


def extract_named_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reports named in deployment requests and return the outcome for each name."""
    tables = Tables(spark, data_dir)
    version = extract.extract_named_reports(
        tables.targets, tables.files, Store.temporary(spark)
    )
    return version.read("reports").drop("error")


def extract_landed_report(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Land the tables, then extract one report (the largest by default) from its partition."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    landed = Tables(
        spark, scans.land_tables(tables.queries, tables.files, store).tree("tables")
    )
    file_counts = landed.files.groupBy("report").count()
    report = (
        report
        or file_counts.agg(F.max(F.struct("count", "report"))["report"]).first()[0]
    )
    return extract.extract_catalog(landed.files, store, report).read("catalog")


def update_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the catalog, apply the file events and return the changed rows."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    extract.init_catalog(tables.files, store)
    return extract.update_catalog(tables.events, store).read("changes")


def publish_query_files(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Publish newly extracted query files and return the full resulting set of query files."""
    tables = Tables(spark, data_dir)
    version = extract.publish_query_files(
        tables.queries, tables.files, Store.temporary(spark), report
    )
    return version.read("query_files").select(
        "query_path", "report_dir", "sql_text", "origin"
    )


def publish_named_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the requested reports' queries folders; return the files and empty folders."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    version = extract.publish_named_reports(
        tables.targets, tables.queries, tables.files, store
    )
    published = version.read("query_files").select("query_path", "origin", "sql_text")
    empty_folders = publishing.find_empty_folders(
        version.read("queries_folders"), published
    )
    listing = published.union(
        empty_folders.select("path", F.lit("empty_folder"), F.lit(None))
    )
    return listing.toDF("path", "kind", "sql_text")


def publish_changed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports, republish those affected by file events; return changed query files."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    version = extract.publish_changed_reports(
        tables.events, tables.queries, tables.files, store
    )
    return version.read("changes")


def preview_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a publish, listing the files it would add or remove and the edits it would lose."""
    tables = Tables(spark, data_dir)
    extracted = materialize(catalog.extract_catalog(tables.files))
    folders = publishing.get_output_folders(
        extracted, layout.find_outermost_roots(tables.files)
    )
    published = publishing.publish_query_files(tables.queries, extracted, folders)
    return publishing.preview_extract(tables.queries, published)
