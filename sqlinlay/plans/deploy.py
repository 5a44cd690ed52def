"""Jobs that process deployment requests. Each writes invalid requests to ``rejected``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.distributed.lookup import LookupKeys
from sqlinlay.operators import sync, tenants
from sqlinlay.plans.incremental import upsert_latest
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Draft, Store, Version
from sqlinlay.sources.tables import SCHEMAS


def create_request_df(
    spark: SparkSession, report: str, env: str, url: str, db_name: str
) -> DataFrame:
    """Create a single-request DataFrame with the ``deploy_targets`` schema."""
    return spark.createDataFrame(
        [(0, report, env, url, db_name, None)], SCHEMAS["deploy_targets"]
    )


def validate_targets(targets: DataFrame, files: DataFrame, store: Store) -> Version:
    """Validate a batch of requests, merge it into ``active`` and write the batch's ``statuses``."""
    with store.commit() as draft:
        validated = materialize(tenants.screen_targets(targets, files))
        record_requests(draft, validated)
        active = draft.read("active", LookupKeys(validated, *tenants.DEPLOYMENT_KEY))
        draft.attach(statuses=tenants.get_target_statuses(validated, active))
    return draft


def retarget_parameters(targets: DataFrame, files: DataFrame, store: Store) -> Version:
    """Write each active request's ``parameter_files`` as a table and to ``<target_id>/<path>``."""
    with store.commit() as draft:
        retargeted = tenants.retarget_parameters(
            select_active_requests(draft, targets, files), files
        )
        draft.export(
            "parameter_files",
            _with_request_folder(draft.write("parameter_files", retargeted)),
        )
    return draft


def onboard_tenants(
    targets: DataFrame, queries: DataFrame, files: DataFrame, store: Store
) -> Version:
    """Sync and retarget a copy of the report for each active request, and write the changed files.

    ``changed_files`` is written as a table and as a ``<target_id>/<path>`` directory tree.
    ``unset_parameters`` lists the parameter files that could not be retargeted to the tenant.
    """
    with store.commit() as draft:
        updated = materialize(sync.updates(sync.sync_queries(queries, files)))
        copies = tenants.build_tenant_copies(
            select_active_requests(draft, targets, files), files, updated
        )
        changed = draft.write(
            "changed_files", copies.dropna(subset="change").drop("unset")
        )
        draft.export("changed_files", _with_request_folder(changed))
        draft.attach(
            unset_parameters=copies.filter("unset").select("target_id", "path")
        )
    return draft


def select_active_requests(
    draft: Draft, targets: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the active requests in ``targets`` and write the invalid ones to ``rejected``."""
    validated = materialize(tenants.screen_targets(targets, files))
    draft.attach(rejected=tenants.filter_rejected_targets(validated))
    return tenants.get_active_targets(validated)


def record_requests(draft: Draft, validated: DataFrame) -> DataFrame:
    """Upsert a batch into ``rejected`` and ``active``, and return the newly active requests."""
    draft.upsert("rejected", tenants.filter_rejected_targets(validated), ["target_id"])
    accepted = tenants.accepted(validated)
    return upsert_latest(
        draft, "active", accepted, tenants.DEPLOYMENT_KEY, tenants.REQUEST_ORDER
    )


def _with_request_folder(df: DataFrame) -> DataFrame:
    """Prefix paths with ``target_id``, as user-entered env and database names are not path-safe."""
    path = F.concat_ws("/", F.col("target_id").cast("string"), "path")
    return df.dropna(subset="new_text").select(path, "new_text")
