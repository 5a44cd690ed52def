"""Format query files in bulk, with per-row error handling."""

import shutil
import subprocess
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import (
    repartition_if_small,
    estimate_task_count,
    with_struct_fields,
)
from sqlinlay.functions import sql_text
from sqlinlay.functions.text import let, make_struct

Formatter = Callable[[str], str]

DEFAULT_COMMAND = ("pg_format", "-")


class FormatterUnavailableError(RuntimeError):
    """Raised when the formatter cannot run at all. Unlike other formatter errors, it fails the job."""


def make_command_formatter(
    command: Sequence[str] = DEFAULT_COMMAND, timeout: float | None = None
) -> Formatter:
    """Create a formatter that pipes each query through a program, which must be installed on every node.

    If ``timeout`` is set, a query that takes more than that many seconds to format fails.
    """
    command = list(command)
    if shutil.which(command[0]) is None:
        raise FormatterUnavailableError(f"{command[0]} is not installed")

    def format_sql(sql: str) -> str:
        try:
            result = subprocess.run(
                command, input=sql.encode(), capture_output=True, timeout=timeout
            )
        except OSError as error:
            raise FormatterUnavailableError(
                f"cannot start {command[0]}: {error}"
            ) from error
        if result.returncode:
            message = result.stderr.decode(errors="replace").strip()
            raise ValueError(
                f"{command[0]} ended with status {result.returncode}: {message}"
            )
        if sql.strip() and not result.stdout.strip():
            raise ValueError(f"{command[0]} printed nothing")
        return result.stdout.decode()

    return format_sql


def format_queries(queries: DataFrame, formatter: Formatter | None = None) -> DataFrame:
    """Add ``status`` (``changed``, ``unchanged`` or ``failed``), ``new_sql`` and ``error``.

    ``formatter`` is any ``str -> str`` function. If it is omitted, the built-in style is applied
    inside the JVM. A row that fails keeps its ``sql_text`` as ``new_sql``.
    """
    if formatter is None:
        results = with_struct_fields(
            repartition_if_small(queries), _format_house_style()
        )
    else:
        # A formatter may take far longer per byte than Spark assumes when it sizes its tasks.
        repartitioned = queries.repartition(estimate_task_count(queries))
        results = with_struct_fields(
            repartitioned, _make_safe_formatter_udf(formatter)("sql_text")
        )
    formatted = F.col("formatted")
    status = F.when(formatted == F.col("sql_text"), "unchanged").otherwise("changed")
    output_columns = {
        "status": F.nvl2(formatted, status, F.lit("failed")),
        "new_sql": F.coalesce(formatted, "sql_text"),
        "error": F.nvl2("sql_text", "error", F.lit("the file is not valid UTF-8")),
    }
    return results.withColumns(output_columns).select(*queries.columns, *output_columns)


def _format_house_style() -> Column:
    return let(
        sql_text.house_style("sql_text"),
        lambda formatted: make_struct(
            formatted=formatted, error=F.when(formatted.isNull(), "unclosed quote")
        ),
    )


def _make_safe_formatter_udf(formatter: Formatter) -> Callable[[str], Column]:
    def try_format(sql: str | None) -> tuple[bytes | None, bytes | None]:
        if sql is None:
            return None, None
        try:
            return str.encode(formatter(sql)), None
        except FormatterUnavailableError:
            raise
        except Exception as error:
            return None, f"{type(error).__name__}: {error}".encode(errors="replace")

    @F.arrow_udf("formatted string, error string")
    def format_batch(sql_texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"formatted": pa.string(), "error": pa.string()})
        return pa.array(map(try_format, sql_texts.to_pylist()), result_type)

    return format_batch
