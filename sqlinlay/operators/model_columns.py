"""Check whether a model's declared columns would still resolve after a sync.

A model binds each of its columns to a result column by name, with a ``sourceColumn:`` line. An edit
that drops or renames that result column still syncs, but breaks the visuals at the next refresh.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import salted_join
from sqlinlay.functions import formula
from sqlinlay.functions.sql_text import NAME_PART, unquoted
from sqlinlay.functions.text import find_all, strip
from sqlinlay.operators import sync
from sqlinlay.operators.columns import SET_OPERATORS, get_top_level_tokens
from sqlinlay.sources.scratch import materialize

# Prefix of the line that maps a model column to a query result column.
SOURCE_COLUMN_MARKER = "sourceColumn:"

# Tokens that end a select list.
_SELECT_LIST_TERMINATORS = [
    *SET_OPERATORS,
    *"from into where group having window order limit offset fetch ;".split(),
]


def audit_model_columns(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per declared ``source_column`` of each model file that a sync would update.

    ``old_state`` describes the embedded SQL and ``new_state`` the query file. Each is ``no_select``,
    ``returned`` (selected by name), ``star`` (possibly selected by a wildcard) or ``absent``. A column
    is ``lost`` if the embedded SQL may return it but the query file does not.
    """
    updates = materialize(
        sync.updates(sync.sync_queries(queries, files)).drop("new_text")
    )
    updates_with_sql = updates.join(
        queries.select("query_path", "sql_text"), "query_path"
    )
    sql_pairs = materialize(
        updates_with_sql.join(files.select("path", "text"), "path").select(
            "path",
            "query_path",
            extract_declared_columns("text").alias("declared"),
            formula.only_call("text")["sql_text"].alias("old"),
            F.col("sql_text").alias("new"),
        )
    ).filter(F.size("declared") > 0)
    sql_texts = sql_pairs.select(F.explode(F.array("old", "new")).alias("sql_text"))
    select_lists = materialize(
        parse_select_lists(sql_texts.withColumn("fingerprint", F.md5("sql_text")))
    )
    sql_pairs = sql_pairs.withColumns({side: F.md5(side) for side in ("old", "new")})
    for side in "old", "new":
        side_select_lists = select_lists.toDF(side, f"{side}_names", f"{side}_has_star")
        sql_pairs = salted_join(
            sql_pairs, side_select_lists, [side], "left", by="path", ways=2
        )

    def column_state(side: str) -> Column:
        return (
            F.when(F.isnull(f"{side}_names"), "no_select")
            .when(F.array_contains(f"{side}_names", F.col("source_column")), "returned")
            .when(F.col(f"{side}_has_star"), "star")
            .otherwise("absent")
            .alias(f"{side}_state")
        )

    in_old, in_new = (
        F.col(f"{side}_state").isin("returned", "star") for side in ("old", "new")
    )
    return (
        sql_pairs.withColumn("source_column", F.explode("declared"))
        .select(
            "path",
            "source_column",
            "query_path",
            column_state("old"),
            column_state("new"),
        )
        .withColumn("lost", in_old & ~in_new)
    )


def extract_declared_columns(text: Column | str) -> Column:
    """Extract the distinct, non-empty source column names from a model file, with quotes removed."""

    def parse_column_name(line: Column) -> Column:
        raw_name = strip(F.substr(line, F.lit(len(SOURCE_COLUMN_MARKER) + 1)))
        return F.regexp_replace(raw_name, r"""(?s)\A(['"])(.*)\1\z""", "$2")

    lines = F.transform(F.split(text, "\n"), lambda line: strip(line))
    declaration_lines = F.filter(
        lines, lambda line: line.startswith(SOURCE_COLUMN_MARKER)
    )
    return F.array_remove(
        F.array_distinct(F.transform(declaration_lines, parse_column_name)), ""
    )


def parse_select_lists(sql_texts: DataFrame) -> DataFrame:
    """Return ``(fingerprint, names, has_star)`` for each ``(fingerprint, sql_text)`` row with a SELECT.

    Only the select list of the first top-level SELECT is parsed, so errors elsewhere are ignored.
    An item's name is its alias or, for a bare column reference, the column name, lowercased unless
    quoted. Other expressions and malformed items have no name.
    """
    token = F.col("token")
    previous = F.col("previous")
    position = F.col("at")
    running_window = Window.partitionBy("query").orderBy("at")
    in_keyword_phrase = F.concat_ws(" ", previous, token).isin(
        "distinct from", "within group"
    )
    in_brackets = F.count_if(token == "[").over(running_window) > F.count_if(
        token == "]"
    ).over(running_window)
    # After AS, even a SQL keyword (other than FROM) is an alias.
    is_alias = F.col("is_alias") | (
        (previous == "as") & token.rlike(r"\A(?!from\z)\p{L}")
    )
    ends_list = token.isin(_SELECT_LIST_TERMINATORS) & ~in_keyword_phrase & ~is_alias
    is_modifier = token.isin("distinct", "all") & (previous == "select")
    opens_item = (
        (position == F.col("start")) | is_modifier | ((token == ",") & ~in_brackets)
    )
    select_tokens = (
        get_top_level_tokens(sql_texts)
        .withColumn(
            "start", F.min(F.when(token == "select", position)).over(running_window)
        )
        .dropna(subset="start")
        .withColumn("has_ended", F.bool_or(ends_list).over(running_window))
        .withColumns({"opens_item": opens_item, "is_alias": is_alias})
        .withColumn("item", F.count_if("opens_item").over(running_window))
        .filter(~F.col("has_ended"))
    )
    is_single_token = F.count_if(~F.col("opens_item")) == 1
    last_token = F.max_by(token, position)
    is_malformed = token.isin("'", '"') | ((token == "as") & ~F.col("follows_value"))
    ends_in_alias = F.max_by("is_alias", position) & last_token.rlike(
        rf"\A{NAME_PART}\z"
    )
    is_aliased = (
        ends_in_alias & (F.count_if("is_alias") == 1) & ~F.bool_or(is_malformed)
    )
    last_part = F.try_element_at(find_all(last_token, NAME_PART), F.lit(-1))
    is_star = is_single_token & ((last_token == "*") | last_token.endswith(".*"))
    is_column = is_single_token & F.max_by("is_name", position) & ~is_star
    name = F.when(
        (is_aliased | is_column) & ~last_token.endswith("}}"), unquoted(last_part)
    )
    items = select_tokens.groupBy("query", "item").agg(
        name.alias("name"), is_star.alias("is_star")
    )
    select_lists = items.groupBy("query").agg(
        F.collect_set("name"), F.bool_or("is_star")
    )
    return select_lists.toDF("fingerprint", "names", "has_star")
