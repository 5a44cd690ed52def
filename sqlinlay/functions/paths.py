"""Column expressions for relative, slash-separated file paths in a report project."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlinlay.functions.text import ColumnOrName, built_once, to_column

# File and folder names defined by the report project format.
MODEL_SUFFIXES = (".m", ".pq", ".json", ".tmdl", ".pbism")
NAMED_MODEL_SUFFIX = ".SemanticModel"
PLAIN_MODEL_FOLDER = "SemanticModel"
TABLES_FOLDER = "Model/tables"
PARAMETER_FILE_SUFFIX = ".SemanticModel/definition/expressions.tmdl"
QUERIES_FOLDER = "queries"
QUERY_SUFFIX = ".sql"


def report_name(path: ColumnOrName) -> Column:
    """Return the first path component."""
    return F.substring_index(path, "/", 1)


def file_name(path: ColumnOrName) -> Column:
    """Return the last path component."""
    return F.substring_index(path, "/", -1)


def stem(path: ColumnOrName) -> Column:
    """Return the file name without its final extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*+\z", "")


@built_once
def parent(path: ColumnOrName) -> Column:
    """Return the parent folder, or an empty string for a top-level path."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def join_path(folder: ColumnOrName, name: Column) -> Column:
    """Join ``folder`` and ``name``, treating an empty ``folder`` as the top level."""
    return F.concat_ws("/", F.nullif(folder, F.lit("")), name)


def path_prefix(path: ColumnOrName, depth: Column) -> Column:
    """Return the first ``depth`` path components."""
    return F.call_function("substring_index", to_column(path), F.lit("/"), depth)


@built_once
def ancestors(path: ColumnOrName) -> Column:
    """Return all ancestor folders, from the top level (an empty string) down to the parent."""
    return F.transform(components(path), lambda _, depth: path_prefix(path, depth))


def components(path: ColumnOrName) -> Column:
    """Split the path into an array. Arrays sort in path order, with ``a/x`` before ``a b/x``."""
    return F.split(path, "/")


def min_path(path: ColumnOrName) -> Column:
    """Aggregate function: return the group's first path in path order."""
    return F.array_join(F.min(components(path)), "/")


@built_once
def has_model_suffix(path: ColumnOrName) -> Column:
    """Check whether the file name has a non-empty stem and a model suffix (case-insensitive)."""
    suffixes = "|".join(suffix.removeprefix(".") for suffix in MODEL_SUFFIXES)
    return file_name(path).rlike(rf"(?is).\.(?:{suffixes})\z")


@built_once
def is_query_file(path: ColumnOrName) -> Column:
    """Check whether the path is a ``.sql`` file at any depth under a ``queries`` folder."""
    in_queries_folder = F.concat(F.lit("/"), path).contains(f"/{QUERIES_FOLDER}/")
    return to_column(path).endswith(QUERY_SUFFIX) & in_queries_folder


def report_dir_of_query(query_path: ColumnOrName) -> Column:
    """Return the parent of the nearest ``queries`` folder above a query file."""
    return F.regexp_extract(query_path, rf"(?s)\A(.*)/{QUERIES_FOLDER}/", 1)


@built_once
def report_dir_of_root(root: ColumnOrName) -> Column:
    """Return the folder containing ``queries``: the parent of a named model, else the root itself."""
    return F.when(to_column(root).endswith(NAMED_MODEL_SUFFIX), parent(root)).otherwise(
        to_column(root)
    )


@built_once
def query_path_in(report_dir: ColumnOrName, query_file: ColumnOrName) -> Column:
    """Return the path of a file directly inside the ``queries`` folder of ``report_dir``."""
    return join_path(report_dir, F.concat(F.lit(f"{QUERIES_FOLDER}/"), query_file))
