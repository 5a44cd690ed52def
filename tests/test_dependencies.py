"""Tests for dependencies between model tables when several files share a filename stem."""

from sqlinlay.operators import dependencies
from tests.support import assert_rows_equal, create_files_df

ROOT = "R/M.SemanticModel"

# File name -> (text, dependency count, refresh level, hops from "1/base.m").
TABLES = {
    "1/base.m": ('#"Missing" #"BASE"', 0, 0, None),
    "2/base.m": (None, 0, 0, None),
    "3/base.m": ('#"base"', 2, 1, 1),
    "alone.m": ('#"alone" #"alone"', 0, 0, None),
    "user.m": ('#"base" #"alone"', 4, 2, 1),
    'a"b.m': ('#"x#"user"', 1, 3, 2),
    "quoter.m": ('#"a"b"', 1, 4, 3),
    "1/twin.m": ('#"twin" #"user"', 2, None, 2),
    "2/twin.m": ('#"twin"', 1, None, 3),
    "behind.m": ('#"twin"', 2, None, 3),
}


def model(spark):
    text_by_path = {f"{ROOT}/{name}": table[0] for name, table in TABLES.items()}
    return create_files_df(spark, text_by_path | {"R/outside.m": '#"base"'})


def test_refresh_order(spark):
    expected = [(f"{ROOT}/{name}", ROOT, *table[1:3]) for name, table in TABLES.items()]
    assert_rows_equal(dependencies.compute_refresh_order(model(spark)), expected)


def test_downstream_tables(spark):
    changed_path = f"{ROOT}/1/base.m"
    changed_df = spark.createDataFrame(
        [(changed_path,), ("R/outside.m",)], "path string"
    )
    expected = [
        (changed_path, f"{ROOT}/{name}", table[3])
        for name, table in TABLES.items()
        if table[3]
    ]
    assert_rows_equal(
        dependencies.find_downstream_tables(model(spark), changed_df), expected
    )
