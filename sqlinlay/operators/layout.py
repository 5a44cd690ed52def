"""Discover a corpus's directory layout: model files, their roots and the syncable folders.

A root is a folder whose name ends in ``.SemanticModel`` (layout ``named``), or that directly contains
``Model/tables`` (``tables``) or ``SemanticModel`` (``plain``). Folders need no rows of their own:
they are inferred from the paths under them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import (
    SALT_MASK_COLUMN,
    join_salted_groups,
    salted_semi_join,
    aggregate_with_salts,
)
from sqlinlay.functions import paths
from sqlinlay.functions.text import built_once, make_struct


def model_files(files: DataFrame) -> DataFrame:
    """Return the non-directory rows whose path has a model suffix."""
    return files.filter(~F.col("is_dir") & paths.has_model_suffix("path"))


def find_all_roots(files: DataFrame) -> DataFrame:
    """Return ``(root, layout)`` for every root, including nested ones."""
    is_named = F.col("kind") == "named"
    root = F.when(~is_named, F.col("holder")).when(F.col("is_folder"), F.col("entry"))
    return (
        _find_model_markers(files)
        .select(root.alias("root"), "kind")
        .filter(F.col("root") != "")
        .groupBy("root")
        .agg(
            F.when(F.bool_or(is_named), "named")
            .when(F.bool_or(F.col("kind") == "tables"), "tables")
            .otherwise("plain")
            .alias("layout")
        )
    )


def discover_roots(files: DataFrame) -> DataFrame:
    """Return every root with its layout, the output folder for its queries, and a ``nested`` flag."""
    roots = find_all_roots(files)
    with_ancestors = with_ancestor_folders(
        roots.withColumn("path", F.col("root")), roots.select("root")
    )
    return with_ancestors.select(
        "root",
        paths.report_name("root").alias("report"),
        "layout",
        paths.report_dir_of_root("root").alias("report_dir"),
        F.col("above").isNotNull().alias("nested"),
    )


def find_outermost_roots(files: DataFrame) -> DataFrame:
    """Return the roots that are not nested in another root. Only these are extracted."""
    return discover_roots(files).filter(~F.col("nested")).drop("nested")


def with_root(
    df: DataFrame, roots: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Add the outermost ``root`` containing each row's path and its ``report_dir``, or nulls if none."""
    return (
        with_ancestor_folders(df, roots.select("root"), listing)
        .withColumn("root", F.col("above")[0])
        .withColumn("report_dir", paths.report_dir_of_root("root"))
        .drop("above")
    )


def assign_model_files(files: DataFrame) -> DataFrame:
    """Return each model file with its root. Files with a null root are never extracted."""
    return with_root(model_files(files).select("path", "report"), find_all_roots(files))


def model_dirs(files: DataFrame) -> DataFrame:
    """Each ``report_dir`` that syncs: it directly holds ``Model/tables`` or a named model."""
    markers = _find_model_markers(files).filter(F.col("kind") != "plain")
    return markers.select(F.col("holder").alias("report_dir")).distinct()


def with_ancestor_folders(
    df: DataFrame, folders: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Add ``above``: the ``folders`` that are ancestors of a row's ``path``, outermost first.

    The prefix join is computed once per distinct parent folder, as an equi-join on its ancestors,
    so ``df`` itself is joined once with no fan-out. ``above`` has at most one folder per level of
    the path, and is null if none match. If ``df`` is expensive to compute, ``listing`` may be any
    cheaper DataFrame that contains all of its paths.
    """
    parent = paths.parent("path")
    with_parent = (df if listing is None else listing).withColumn("_parent", parent)
    prefixes = F.array_append(paths.ancestors("_parent"), F.col("_parent"))
    exploded = aggregate_with_salts(with_parent, ["_parent"], by="path").withColumn(
        "folder", F.explode(prefixes)
    )
    ancestors_by_parent = (
        salted_semi_join(exploded, folders.toDF("folder"), by="_parent")
        .groupBy("_parent", SALT_MASK_COLUMN)
        .agg(F.sort_array(F.collect_set("folder")).alias("above"))
    )
    joined = join_salted_groups(
        df.withColumn("_parent", parent), ancestors_by_parent, ["_parent"], by="path"
    )
    return joined.drop("_parent")


def _find_model_markers(files: DataFrame) -> DataFrame:
    """Return ``(holder, entry, is_folder, kind)`` for each path component that marks a model."""
    components = F.posexplode(paths.components("path")).alias("depth", "name")
    markers = files.select("path", "is_dir", components).select(
        _marker().alias("marker")
    )
    return markers.select("marker.*").dropna(subset="kind")


@built_once
def _marker() -> Column:
    depth, name = F.col("depth"), F.col("name")
    model_folder, tables_folder = paths.TABLES_FOLDER.split("/")
    parent, entry, child = (
        paths.path_prefix("path", depth + offset) for offset in range(3)
    )
    kind = (
        F.when(name.endswith(paths.NAMED_MODEL_SUFFIX), "named")
        .when(name == paths.PLAIN_MODEL_FOLDER, "plain")
        .when(
            (name == model_folder)
            & (child == paths.join_path(entry, F.lit(tables_folder))),
            "tables",
        )
    )
    is_folder = F.col("is_dir") | (entry != F.col("path"))
    return make_struct(holder=parent, entry=entry, is_folder=is_folder, kind=kind)
