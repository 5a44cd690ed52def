import io
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from sqlinlay.operators.uploads import with_query_location


def assert_rows_equal(result, expected_rows):
    """Assert that a DataFrame or list has exactly the expected rows, including duplicates, in any order."""
    actual_rows = result if isinstance(result, list) else result.collect()
    actual = Counter(map(tuple, actual_rows))
    expected = Counter(map(tuple, expected_rows))
    unexpected, missing = (
        sorted(rows, key=repr)[:3] for rows in (actual - expected, expected - actual)
    )
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def create_files_df(spark, text_by_path):
    rows = [
        (path, path.partition("/")[0], False, text)
        for path, text in text_by_path.items()
    ]
    return spark.createDataFrame(
        rows, "path string, report string, is_dir boolean, text string"
    )


def create_queries_df(spark, sql_by_path):
    df = spark.createDataFrame(
        list(sql_by_path.items()), "query_path string, sql_text string"
    )
    return with_query_location(df)


def to_local_path(location):
    return Path(str(location).removeprefix("file:"))


def write_tree(root_dir, contents):
    """Write files, given as ``{relative path: bytes}``, under a local directory and return its path."""
    for path, content in contents.items():
        Path(root_dir, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root_dir, path).write_bytes(content)
    return str(root_dir)


def read_tree_contents(location):
    """Return ``{relative path: bytes}`` for all files under a local directory."""
    root_dir = to_local_path(location)
    return {
        str(p.relative_to(root_dir)): p.read_bytes()
        for p in root_dir.rglob("*")
        if p.is_file()
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setJobGroup(job_group, "")
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = [
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    ]
    counts += [
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in set(stage_ids)
    ]


@contextmanager
def written_plans():
    """Yield a list that captures the query plan of each Parquet write in the block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df):
    """Execute the DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    return get_query_plan(df)
