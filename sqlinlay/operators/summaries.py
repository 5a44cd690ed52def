"""Per-report summaries that combine the results of several jobs."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.functions import paths
from sqlinlay.operators import catalog, parameters
from sqlinlay.operators.calls import extract_calls, malformed_calls
from sqlinlay.operators.counting import count_with_total, marks, count_rows_by_key
from sqlinlay.operators.formatting import format_queries
from sqlinlay.operators.runs import find_failing_queries
from sqlinlay.operators.sync import sync_queries
from sqlinlay.sources.scratch import materialize


def count_format_outcomes(formatted: DataFrame) -> DataFrame:
    """Count checked, changed and failed files per report and in total. Failures count as checked."""
    return count_with_total("report", _format_flags(formatted, "report"))


def count_sync_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count sync outcomes per ``report_dir`` and in total."""
    return count_with_total("report_dir", _sync_flags(outcomes, "report_dir"))


def count_stage_outcomes(
    files: DataFrame, extracted: DataFrame, formatted: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count extract, format and sync outcomes per report and in total."""
    return count_with_total(
        "report",
        marks(files, "report"),
        marks(extracted, "report", n_extracted=F.lit(True)),
        _format_flags(formatted, "report"),
        _sync_flags(outcomes, "report"),
    )


def summarize_dry_run(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize what the extract, format and sync jobs would each do to the current tables."""
    return count_stage_outcomes(
        files,
        catalog.extract_catalog(files),
        format_queries(queries),
        sync_queries(queries, files),
    )


def check_release_readiness(
    queries: DataFrame, files: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count each report's open issues by type, and flag it as ``ready`` if there are none."""

    def with_report(df: DataFrame) -> DataFrame:
        return df.withColumn("report", paths.report_name("path"))

    calls = materialize(extract_calls(files))
    extracted = catalog.deduplicate(catalog.get_reads_with_root(calls, files))
    placeholders = parameters.audit_placeholders(calls, files)
    status = F.col("status")
    issues = {
        "n_malformed": with_report(malformed_calls(calls)),
        "n_conflicts": catalog.get_conflict_keys(extracted),
        "n_out_of_sync": sync_queries(queries, files).filter(
            ~status.isin("unchanged", "not_syncable")
        ),
        "n_bad_placeholders": with_report(
            placeholders.filter(status.isin(*parameters.BROKEN_STATUSES))
        ),
        "n_failing": find_failing_queries(runs),
    }
    is_ready = reduce(add, map(F.col, issues)) == 0
    counts = count_rows_by_key("report", n_files=files, **issues).filter(
        F.col("n_files") > 0
    )
    return counts.select("report", *issues, is_ready.alias("ready"))


def _format_flags(formatted: DataFrame, key: str) -> DataFrame:
    status = F.col("status")
    return marks(
        formatted,
        key,
        n_checked=F.lit(True),
        n_formatted=status == "changed",
        n_format_failed=status == "failed",
    )


def _sync_flags(outcomes: DataFrame, key: str) -> DataFrame:
    status = F.col("status")
    return marks(
        outcomes,
        key,
        n_updated=status == "updated",
        n_unchanged=status == "unchanged",
        n_unmatched=status == "unmatched",
        n_skipped=~status.isin("updated", "unchanged", "unmatched"),
    )
