"""Extract model parameters, and audit and bind the embedded SQL placeholders that reference them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import with_struct_fields
from sqlinlay.distributed.skew import salted_join
from sqlinlay.functions import declarations, paths, sql_text
from sqlinlay.functions.text import value_counts
from sqlinlay.operators import layout

_PARAMETER_NAME = r"\A[A-Za-z_][A-Za-z0-9_]*+\z"

# Placeholder statuses that always break a refresh.
BROKEN_STATUSES = ("missing", "wrong_case", "not_text")


def is_parameter_file() -> Column:
    """Return whether a report file row is the parameter file of a named model."""
    return ~F.col("is_dir") & F.col("path").endswith(paths.PARAMETER_FILE_SUFFIX)


def parameter_files(files: DataFrame) -> DataFrame:
    """Return ``(path, report, root, text)`` for each parameter file, including those of nested models."""
    root = paths.parent(paths.parent("path"))
    return files.filter(is_parameter_file()).select(
        "path", "report", root.alias("root"), "text"
    )


def model_parameters(files: DataFrame) -> DataFrame:
    """Return one row per parameter file and declared name; ``value`` is null for non-text values."""
    parameter_fields = F.inline(declarations.parameters("text"))
    parameters = parameter_files(files).select("path", "root", parameter_fields)
    return parameters.select("path", "name", "root", "value", "n_declared")


def with_parameters(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``parameters``, the name-to-value map for each row's ``root``; null without a parameter file."""
    parameter_map = declarations.values("text").alias("parameters")
    parameters_by_root = parameter_files(files).select("root", parameter_map)
    return salted_join(df, parameters_by_root, ["root"], "left", by="path")


def audit_placeholders(calls: DataFrame, files: DataFrame) -> DataFrame:
    """Check each placeholder of each call under a root against the model's declared parameters."""
    usages = calls.select(
        "path",
        "call_idx",
        F.inline(value_counts("placeholders")).alias("placeholder", "n_uses"),
    )
    usages_with_root = layout.with_root(
        usages, layout.find_all_roots(files), listing=files
    ).dropna(subset="root")
    name = F.col("placeholder")
    parameters = F.col("parameters")
    matches_ignoring_case = F.exists(
        F.map_keys(parameters), lambda key: F.lower(key) == F.lower(name)
    )
    status = (
        F.when(~name.rlike(_PARAMETER_NAME), "expression")
        .when(parameters.isNull(), "no_parameter_file")
        .when(F.try_element_at(parameters, name).isNotNull(), "bound")
        .when(F.map_contains_key(parameters, name), "not_text")
        .when(matches_ignoring_case, "wrong_case")
        .otherwise("missing")
    )
    return with_parameters(usages_with_root, files).select(
        "path", "call_idx", "placeholder", "root", "n_uses", status.alias("status")
    )


def find_unused_parameters(calls: DataFrame, files: DataFrame) -> DataFrame:
    """Return the non-connection parameters that their model's embedded SQL never references.

    A name counts as used if it appears as a token in any placeholder, as in ``Text.From(name)``.
    """
    tokens = F.array_distinct(sql_text.tokens(F.array_join("placeholders", " ")))
    usages = calls.select("path", F.explode(tokens).alias("name"))
    with_ancestors = layout.with_ancestor_folders(
        usages, parameter_files(files).select("root"), listing=files
    )
    used_names = with_ancestors.select(
        F.explode("above").alias("root"), "name"
    ).distinct()
    return (
        model_parameters(files)
        .filter(~F.col("name").isin(declarations.URL, declarations.DATABASE))
        .join(used_names, ["root", "name"], "left_anti")
        .select("path", "name", "root", "value")
    )


def bind_parameters(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Bind model parameters into each catalog query, adding ``bound_sql``, ``n_bound`` and ``n_unbound``."""
    bind_result = sql_text.fill_placeholders("sql_text", "parameters")
    return with_struct_fields(with_parameters(catalog, files), bind_result).drop(
        "parameters"
    )
