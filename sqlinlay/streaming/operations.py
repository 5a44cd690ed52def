"""Streaming jobs for deployed reports: connection requests and refresh failures."""

from pyspark.sql import DataFrame

from sqlinlay.distributed.lookup import LookupKeys
from sqlinlay.operators import runs, tenants
from sqlinlay.plans.deploy import record_requests
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Draft, Store
from sqlinlay.streaming.runner import StreamJob


def retarget_requests(feed: DataFrame, files: DataFrame, store: Store) -> StreamJob:
    """Maintain each tenant's ``parameter_files``, and the ``active`` and ``rejected`` requests."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        if not draft.has("deployment_files"):
            draft.write(
                "deployment_files",
                tenants.filter_deployment_files(files),
                by=["report"],
            )
        report_files_df = materialize(
            draft.read("deployment_files", LookupKeys(batch_df, "report"))
        )
        activated_df = record_requests(
            draft, materialize(tenants.screen_targets(batch_df, report_files_df))
        )
        retargeted_df = tenants.retarget_parameters(activated_df, report_files_df)
        draft.upsert("parameter_files", retargeted_df, ["env", "db_name", "path"])

    return StreamJob(feed, store, process_batch)


def refresh_failures(feed: DataFrame, store: Store) -> StreamJob:
    """Maintain hourly failure counts in ``hours`` by upserting an update-mode aggregation."""

    def process_batch(draft: Draft, updates_df: DataFrame) -> None:
        draft.upsert("hours", updates_df, ["env", "hour_start"])

    return StreamJob(
        runs.count_hourly_failures(feed), store, process_batch, output_mode="update"
    )
