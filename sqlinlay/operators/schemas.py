"""Validate each tenant's queries against its schema listing, without connecting to the database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import with_struct_fields
from sqlinlay.distributed.skew import (
    join_salted_groups,
    salted_semi_join,
    aggregate_with_salts,
    salted_join,
)
from sqlinlay.functions import sql_text
from sqlinlay.functions.text import find_all, make_struct
from sqlinlay.operators.columns import column_references
from sqlinlay.operators.parameters import bind_parameters
from sqlinlay.operators.tenants import join_requests
from sqlinlay.sources.scratch import materialize

_DATABASE_KEY = ("env", "db_name")
_TABLE_KEY = (*_DATABASE_KEY, "schema_name", "table_name")


def check_tenant_schemas(
    requests: DataFrame, catalog: DataFrame, files: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the ``status`` and ``missing`` objects for each request and each query in its report.

    The status is the first match among ``no_database``, ``missing_table``, ``missing_column``,
    ``unchecked`` and ``present``. Columns are checked in every clause and subquery. An ambiguous
    column is reported as missing from every candidate table if none contains it. ``unchecked``
    means that a table is not qualified as ``schema.table``, a name could not be resolved to a
    listed column, or some syntax is unsupported. Unquoted identifiers are lowercased.

    Cost scales with the number of tables a request's queries read, not the number of columns: each
    table is looked up once per query, and skipped if its database is missing. Column lineage is
    computed only for reports with at least one requested database in the listings.
    """
    flagged_requests = materialize(_with_has_database(requests, listings))
    requirements = _get_schema_requirements(
        catalog,
        files,
        flagged_requests.filter("has_database").select("report").distinct(),
    )
    tables = F.inline_outer(F.when(F.col("has_database"), F.col("tables")))
    required_tables = (
        join_requests(materialize(requirements), flagged_requests)
        .select("*", tables)
        .drop("tables")
    )
    joined = salted_join(
        required_tables,
        _aggregate_table_listings(listings),
        _TABLE_KEY,
        "left",
        by="path",
        ways=2,
    )
    absent = F.transform(
        F.filter("needs", lambda each: ~_is_requirement_met(each)), _with_table_names
    )
    met_choices = F.array_remove(F.filter("needs", _is_requirement_met)["choice"], "")
    keys = "target_id", "root", "fingerprint", "query_file", *_DATABASE_KEY
    unmet = F.filter("absent", lambda each: ~F.array_contains("met", each["choice"]))
    confirmed_unmet = F.filter("unmet", lambda each: each["is_sure"])
    violations = F.array_distinct(
        F.transform(confirmed_unmet, lambda each: each.dropFields("choice"))
    )
    checked = (
        joined.groupBy(*keys, "has_database", "is_complete")
        .agg(
            F.flatten(F.collect_list(absent)).alias("absent"),
            F.flatten(F.collect_set(met_choices)).alias("met"),
        )
        .withColumn("unmet", unmet)
        .withColumn("gaps", F.sort_array(violations))
    )
    min_depth = F.get("gaps", 0)["depth"]
    most_severe = F.filter("gaps", lambda each: each["depth"] == min_depth)
    missing = F.array_join(
        F.transform(most_severe, lambda each: F.array_join(each["need"], ".")), ", "
    )
    status = (
        F.when(~F.col("has_database"), "no_database")
        .when(min_depth == 2, "missing_table")
        .when(min_depth == 3, "missing_column")
        .when(F.col("is_complete") & (F.size("unmet") == 0), "present")
        .otherwise("unchecked")
    )
    return checked.select(*keys, status.alias("status"), missing.alias("missing"))


def _get_schema_requirements(
    catalog: DataFrame, files: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each query's ``tables`` with their schema requirements in ``needs``.

    ``depth`` is 2 for a table requirement and 3 for a column requirement. Requirements that share
    a ``choice`` are alternatives, so only one must be met. An unmet requirement is inconclusive
    unless ``is_sure`` is true. Column references are extracted only for queries in ``reports``.
    """
    bound = bind_parameters(catalog, files).withColumn("bound_md5", F.md5("bound_sql"))
    bound = materialize(bound.drop("sql_text"))
    report_queries = salted_semi_join(bound, reports, by="path")
    sql_texts = report_queries.select("bound_md5", "bound_sql").toDF(
        "fingerprint", "sql_text"
    )
    qualified_column = F.concat(
        _table("source"), F.array(sql_text.unquoted(F.col("source_column")))
    )
    choice = F.when(F.size("options") > 1, F.md5(F.to_json("options"))).otherwise("")
    alternatives = F.transform(
        "options", lambda names: _make_requirement(names, choice, F.col("is_sure"))
    )
    column_requirements = (
        column_references(sql_texts)
        .withColumnRenamed("fingerprint", "bound_md5")
        .repartition("bound_md5")
        .withColumn("column", qualified_column)
        .groupBy("bound_md5", "reference")
        .agg(
            F.sort_array(F.collect_set("column")).alias("options"),
            F.bool_and(F.isnotnull("column")).alias("is_sure"),
        )
        .groupBy("bound_md5")
        .agg(
            F.flatten(F.collect_set(alternatives)).alias("columns"),
            F.bool_and(F.size("options") > 0).alias("is_traced"),
        )
    )
    # Strip CTE column lists; a CTE that has one would otherwise be mistaken for a table.
    stripped_sql = F.regexp_replace(
        "bound_sql", r"\([^()']*+\)(?=\s*+(?i:as)\s*+\()", " "
    )
    with_tables = bound.withColumn(
        "tables", F.transform(sql_text.sources(stripped_sql), _table)
    )
    table_requirements = F.transform(
        F.array_compact("tables"),
        lambda names: _make_requirement(names, F.lit(""), F.lit(True)),
    )
    requirements = F.array_distinct(
        F.concat(table_requirements, F.coalesce("columns", F.array()))
    )
    is_complete = F.forall("tables", F.isnotnull) & F.coalesce("is_traced", F.lit(True))
    salted_requirements = aggregate_with_salts(bound, ["bound_md5"], by="path").join(
        column_requirements.hint("merge"), "bound_md5"
    )
    joined = join_salted_groups(
        with_tables, salted_requirements.hint("merge"), ["bound_md5"], by="path"
    )
    return with_struct_fields(
        joined, make_struct(needs=requirements, is_complete=is_complete)
    ).select(
        *("report", "root", "fingerprint", "path", "query_file", "is_complete"),
        _group_by_table(F.col("needs")).alias("tables"),
    )


def _make_requirement(names: Column, choice: Column, is_sure: Column) -> Column:
    return make_struct(depth=F.size(names), need=names, choice=choice, is_sure=is_sure)


def _group_by_table(needs: Column) -> Column:
    """Group requirements by table.

    The result is replicated to every request, so schema and table names are stored once per table
    rather than on each requirement.
    """

    def drop_table_names(each: Column) -> Column:
        return each.withField("column", F.get(each["need"], 2)).dropFields("need")

    def get_table(each: Column) -> Column:
        return F.slice(each["need"], 1, 2)

    def with_requirements(table: Column) -> Column:
        requirements = F.filter(needs, lambda each: get_table(each) == table)
        return make_struct(
            schema_name=table[0],
            table_name=table[1],
            needs=F.transform(requirements, drop_table_names),
        )

    return F.transform(
        F.array_distinct(F.transform(needs, get_table)), with_requirements
    )


def _with_table_names(each: Column) -> Column:
    names = F.slice(
        F.array("schema_name", "table_name", each["column"]), 1, each["depth"]
    )
    return _make_requirement(names, each["choice"], each["is_sure"])


def _with_has_database(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``has_database``, which is true if the request's database appears in the listings."""
    databases = (
        listings.select(*_DATABASE_KEY)
        .distinct()
        .withColumn("has_database", F.lit(True))
    )
    joined = salted_join(
        requests, databases, _DATABASE_KEY, "left", by="target_id", ways=2
    )
    return joined.fillna(False, "has_database")


def _aggregate_table_listings(listings: DataFrame) -> DataFrame:
    """Return one row per table with the union of ``column_names`` across its listings."""
    column_names = F.array_distinct(F.flatten(F.collect_set("column_names")))
    return listings.groupBy(*_TABLE_KEY).agg(column_names.alias("column_names"))


def _is_requirement_met(each: Column) -> Column:
    """Check a requirement against its table's ``column_names``, which is null for a missing table."""
    has_column = F.array_contains("column_names", each["column"]).eqNullSafe(True)
    return F.when(each["depth"] == 2, F.isnotnull("column_names")).otherwise(has_column)


def _table(source: Column | str) -> Column:
    """Parse a canonical ``schema.table`` into two unquoted identifiers; null for any other source."""
    parts = find_all(source, sql_text.NAME_PART)
    is_qualified_table = (F.size(parts) == 2) & ~F.exists(
        parts, lambda part: part.startswith("{{")
    )
    return F.when(is_qualified_table, F.transform(parts, sql_text.unquoted))
