"""Column-level lineage: the database columns a query reads and the sources of each output column.

Queries are tokenized into a DataFrame. Window functions over each query's tokens identify its
blocks (the outer query, subqueries and CTEs), their select items and the relations they read.
Joins then trace every output column through the blocks to a source table. The large joins use the
query as their only join key, so that its rows stay in the same partition between steps.

Table schemas are not available. A ``*`` over a table is therefore not expanded, and a column that
could come from several relations is listed under each of them with ``certain`` set to false.
``certain`` is also false throughout any query that uses unsupported syntax.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import (
    count_full_tasks,
    input_bytes,
    estimate_task_count,
    with_struct_fields,
)
from sqlinlay.functions import sql_text
from sqlinlay.functions.sql_text import COMMENT, DOTTED_NAME, NAME_PART, SINGLE_QUOTED
from sqlinlay.functions.text import (
    NON_SPACE,
    WORD_CHARS,
    find_all,
    make_struct,
    replace_literals,
)
from sqlinlay.sources.scratch import materialize, materialize_and_measure

# SQL keywords, grouped by role: starting a clause, forming or ending a value, connecting values,
# and naming an EXTRACT field.
SET_OPERATORS = "union intersect except".split()
CLAUSE_KEYWORDS = (
    SET_OPERATORS
    + (
        "with select from join on using where group having window qualify order limit offset fetch "
        "insert update delete values"
    ).split()
)
VALUE_KEYWORDS = (
    "end null true false current_date current_time current_timestamp".split()
)
CONNECTIVE_KEYWORDS = (
    "all and any array as asc between both by case collate cross desc distinct else escape exists "
    "filter following full ilike in inner interval is lateral leading left like natural not or "
    "outer over partition preceding recursive right rows then trailing unbounded when within"
).split()
DATE_FIELDS = "year quarter month week day dow doy hour minute second epoch".split()

# Unquoted keywords that are never column names, and those that can be in some dialects.
SESSION_KEYWORDS = (
    "current_user current_role current_schema current_catalog session_user localtime localtimestamp"
).split()
DIALECT_KEYWORDS = (
    "user system_user sysdate systimestamp rownum rowid ctid unknown symmetric".split()
)

# Extraction does not decode this escape sequence, but the database receives a line break.
_COMBINED_ESCAPES = {"#(cr,lf)": "\r\n"}

_OUTER_BLOCK = -1

# Approximate bytes needed per byte of compressed SQL while sorting its tokens.
_SORTED_BYTES = 200

_WORD_END = f"(?![{WORD_CHARS}])"
_TYPE_SIZE = r"(?:\([\d,]++\))?"
_MULTIWORD_TYPE = (
    rf"(?:time(?:stamp)?{_TYPE_SIZE} ?with(?:out)? time zone|double precision|(?:character|bit) varying)"
    + _WORD_END
)
_PAREN_LIST = reduce(
    lambda inner, _: rf"\((?:[^()']++|{SINGLE_QUOTED}|{inner})*+\)", range(4), "(?!)"
)

# Syntax that does not affect lineage: comments, casts, and modifiers that only pick or order rows.
_IGNORED = (
    rf"{COMMENT}|:: ?(?:{_MULTIWORD_TYPE}|{DOTTED_NAME}){_TYPE_SIZE}(?: ?\[\d*+\])*+|distinct on{_PAREN_LIST}"
    rf"|(?<=select |distinct )top(?: \d++|\(\d++\))(?: ?percent{_WORD_END})?(?: ?with ties{_WORD_END})?"
    rf"|nulls (?:first|last){_WORD_END}"
)
_OPERATOR_PHRASES = ("at time zone", "similar to")
_KNOWN_SYMBOLS = "(),[]*/%+-<>=!|&^~"


def column_lineage(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog row, output column and source column.

    ``position`` is the 1-based index of the output column; a ``*`` over tables counts as one
    column. An output with no source column, such as a constant or ``count(*)``, has one row with a
    null ``source``.
    """
    catalog = materialize(catalog.select("root", "fingerprint", "sql_text"))
    items = _parse_clause_items(_placed(catalog))
    items = items.filter(F.col("is_relation") | F.col("clause").isin("with", "select"))
    items = items.drop("references", "is_doubtful", "is_lateral")
    select_inputs = _expand_stars(_get_select_inputs(materialize(items)))
    output_keys = ["query", "position", "output_column"]
    has_source = F.col("source").isNotNull()
    query_lineage = (
        _trace_to_sources(select_inputs)
        .repartition("query")
        .groupBy(
            *output_keys,
            "source",
            F.when(has_source, F.col("column")).alias("source_column"),
        )
        .agg(F.bool_or("certain").alias("certain"))
        .withColumn(
            "is_fed", F.bool_or(has_source).over(Window.partitionBy(*output_keys))
        )
        .filter(has_source | ~F.col("is_fed"))
        .drop("is_fed")
        .withColumnRenamed("query", "fingerprint")
    )
    return catalog.join(query_lineage.hint("merge"), "fingerprint").select(
        "root", *query_lineage.columns
    )


def column_references(texts: DataFrame) -> DataFrame:
    """Resolve column references in all clauses of ``(fingerprint, sql_text)`` rows to sources.

    Rows that share a ``reference`` are candidates: the query requires at least one ``source`` among
    them to contain the ``source_column``. A null ``source`` is a candidate that cannot be resolved
    to a table, for example because of an unknown qualifier, a placeholder or unsupported syntax.
    """
    items = materialize(_parse_clause_items(_placed(texts, with_distinct_keys=True)))
    references = materialize(_resolve_column_references(items))
    in_first_branch = F.col("branch") == F.min("branch").over(
        Window.partitionBy("query", "block")
    )
    outputs = items.filter(
        (F.col("clause") == "select") & (F.col("block") != _OUTER_BLOCK)
    )
    outputs = outputs.withColumn("is_naming", in_first_branch).filter("is_naming")
    output_names = outputs.select(
        "query", "block", _output_name().alias("column")
    ).union(items.select("query", F.array_min("inners"), F.explode("column_list")))
    stars = outputs.filter(_output_name() == "*").select("query", "item", "block")
    stars = stars.join(references.filter(F.col("column") == "*"), ["query", "item"])
    stars = stars.select("query", "block", "source", "inner")

    # A block's named outputs are already references. Resolve any other name through its stars.
    frontier = references.filter(~F.col("column").eqNullSafe("*") | F.col("is_lost"))
    frontier = visited = frontier.select(
        "query", "reference", "column", "source", "inner"
    )
    while True:
        pending = (
            frontier.dropna(subset="inner")
            .drop("source")
            .withColumnRenamed("inner", "block")
        )
        unmatched = pending.join(
            output_names, ["query", "block", "column"], "left_anti"
        )
        expanded = unmatched.join(stars, ["query", "block"], "left").select(
            visited.columns
        )
        frontier, metrics = materialize_and_measure(
            expanded.subtract(visited.dropna(subset="inner")), n_open=F.count("inner")
        )
        visited = visited.union(frontier)
        if not metrics["n_open"]:
            leaves = visited.filter(F.col("inner").isNull()).drop("inner")
            return leaves.withColumnsRenamed(
                {"query": "fingerprint", "column": "source_column"}
            )


def get_top_level_tokens(texts: DataFrame) -> DataFrame:
    """Return the tokens of ``(fingerprint, sql_text)`` rows that are outside all parentheses.

    Each row has the fingerprint as ``query``, the position ``at``, the adjacent tokens, and the
    flags ``is_name``, ``follows_value`` and ``is_alias``. Unmatched closing parentheses are ignored
    when determining the top level.
    """
    base_depth = F.least(F.min("depth").over(_running_window()), F.lit(0))
    return _with_token_roles(
        _tokenize(texts).withColumn("ground", base_depth).filter("depth = ground")
    )


def _tokenize(catalog: DataFrame, *, with_distinct_keys: bool = False) -> DataFrame:
    """Split each distinct SQL text into tokens with position ``at``, adjacent tokens and ``depth``.

    For a parenthesis, ``holds`` classifies what the pair encloses: a ``block``, one ``branch`` of a
    set operation or a join, or a plain ``value``. ``with_distinct_keys`` retains the DISTINCT ON
    keys as an extra unnamed select item.
    """
    phrase_pattern = f"{_MULTIWORD_TYPE}|(?:{'|'.join(_OPERATOR_PHRASES)}){_WORD_END}"
    token_pattern = (
        rf"(?:{SINGLE_QUOTED})++|{phrase_pattern}|{DOTTED_NAME}(?:\.\*)?|{NON_SPACE}"
    )
    canonical_sql = sql_text.canonical(replace_literals("sql_text", _COMBINED_ESCAPES))
    if with_distinct_keys:
        canonical_sql = F.regexp_replace(
            canonical_sql, f"distinct on({_PAREN_LIST})", "distinct$1,"
        )
    words = F.array_remove(
        find_all(canonical_sql, f"{_IGNORED}|({token_pattern})", 1), ""
    )
    operator = F.when(F.col("previous") == "all", F.col("earlier")).otherwise(
        F.col("previous")
    )
    starts_relation = F.col("token").isin("from", "join") & (
        F.col("previous") != "distinct"
    )
    groups_joins = _last_non_null(F.when(F.col("token") != "(", starts_relation))
    paren_type = (
        F.when(
            F.col("groups_joins") & ~F.col("next").isin("select", "with", "values"),
            "branch",
        )
        .when(~F.col("next").isin("select", "with"), "value")
        .when(operator.isin(")", *SET_OPERATORS), "branch")
        .otherwise("block")
    )
    n_tasks = max(
        estimate_task_count(catalog),
        count_full_tasks(_SORTED_BYTES * input_bytes(catalog)),
    )
    bracket_delta = (F.col("token") == "[").cast("int") - (F.col("token") == "]").cast(
        "int"
    )
    window_columns = {
        "depth": _nesting_depth(F.lit(True)),
        "is_unbracketed": F.sum(bracket_delta).over(_running_window()) == 0,
        "groups_joins": groups_joins,
    }
    texts = catalog.select(F.col("fingerprint").alias("query"), "sql_text").distinct()
    adjacent_tokens = (
        F.coalesce(F.get("words", F.col("at") + offset), F.lit("")).alias(name)
        for name, offset in {"earlier": -2, "previous": -1, "next": 1}.items()
    )
    return (
        with_struct_fields(
            texts.repartition(n_tasks, "query"), make_struct(words=words)
        )
        .select("query", "words", F.posexplode("words").alias("at", "token"))
        .select("query", "at", "token", *adjacent_tokens)
        .withColumns(window_columns)
        .withColumn(
            "holds", _last_non_null(F.when(F.col("token") == "(", paren_type), "depth")
        )
        .drop("groups_joins")
    )


def _placed(texts: DataFrame, *, with_distinct_keys: bool = False) -> DataFrame:
    """Tokenize and assign each token a ``block``, ``clause``, SELECT ``branch`` and list ``item``.

    Blocks, branches and items are identified by their start position. The parentheses around a
    block belong to the enclosing block, and the opening one holds the nested block's ID in
    ``inner``. ``top`` flags tokens that are not further parenthesized within their block.

    Assigning blocks costs three extra sorts of the tokens, so single-block queries skip that step.
    """
    may_be_nested = _may_have_subquery(F.lower("sql_text"))
    flat, nested = (
        _tokenize(texts.filter(condition), with_distinct_keys=with_distinct_keys)
        for condition in (~may_be_nested, may_be_nested)
    )
    flat = _assign_clauses(
        flat.withColumns({"block": F.lit(_OUTER_BLOCK), "top": _is_top_level(F.lit(0))})
    )
    return flat.unionByName(
        _assign_clauses(_assign_blocks(nested), "level"), allowMissingColumns=True
    )


def _may_have_subquery(text: Column) -> Column:
    """Check for a parenthesized block or branch, with false positives but no false negatives."""
    from_first_paren = F.substr(text, F.instr(F.concat(text, F.lit("(")), "("))
    no_identifier = r'(?!\s*+(?!distinct|nulls)[\w"{])'
    may_group_joins = text.rlike(f"from{no_identifier}") | text.rlike(
        f"join{no_identifier}"
    )
    return (
        from_first_paren.contains("select")
        | from_first_paren.contains("with")
        | may_group_joins
    )


def _assign_blocks(tokens: DataFrame) -> DataFrame:
    token = F.col("token")
    encloses_block = F.col("holds").eqNullSafe("block")
    inner_block = F.when(encloses_block & (token == "("), F.col("at"))
    block_start = F.when(F.col("opened").isNotNull(), F.struct("opened", "depth"))
    return (
        tokens.filter(~(token.isin("(", ")") & F.col("holds").eqNullSafe("branch")))
        .withColumns(
            {
                "inner": inner_block,
                "opened": F.lag(inner_block).over(_token_window()),
                "depth": _nesting_depth(F.lit(True)),
                "level": _nesting_depth(encloses_block),
            }
        )
        .withColumn("start", _last_non_null(block_start, "level"))
        .withColumns(
            {
                "block": F.coalesce("start.opened", F.lit(_OUTER_BLOCK)),
                "top": _is_top_level(F.zeroifnull("start.depth")),
            }
        )
    )


def _is_top_level(base_depth: Column) -> Column:
    return (F.col("depth") == base_depth) & F.col("is_unbracketed")


def _assign_clauses(tokens: DataFrame, *keys: str) -> DataFrame:
    token = F.col("token")
    position = F.col("at")
    is_top = F.col("top")
    in_phrase = F.concat_ws(" ", "previous", token).isin(
        "distinct from", "within group"
    )
    starts_clause = is_top & token.isin(CLAUSE_KEYWORDS) & ~in_phrase
    return tokens.withColumns(
        {
            "clause": _last_non_null(F.when(starts_clause, token), *keys),
            "branch": _last_non_null(
                F.when(is_top & (token == "select"), position), *keys
            ),
            "item": _last_non_null(
                F.when(starts_clause | (is_top & (token == ",")), position), *keys
            ),
        }
    )


def _parse_clause_items(tokens: DataFrame) -> DataFrame:
    """Aggregate tokens into one row per select item, relation, CTE, condition or key.

    ``is_understood`` is true if the whole query uses only supported syntax. ``is_doubtful`` is true
    if the item's column references cannot all be distinguished from its other tokens.
    """
    token = F.col("token")
    prev_token = F.col("previous")
    next_token = F.col("next")
    position = F.col("at")
    is_top = F.col("top")
    clause = F.col("clause")
    is_name, follows_value, is_alias = map(
        F.col, ("is_name", "follows_value", "is_alias")
    )
    is_non_column_name = (
        (next_token == "(")
        | next_token.startswith("'")
        | prev_token.isin("collate", "over")
        | (token.isin(DATE_FIELDS) & (prev_token == "(") & (next_token == "from"))
        | (token.startswith("{{") & token.endswith("}}"))
        | ((token == "current") & (next_token == "row"))
        | token.isin(SESSION_KEYWORDS)
    )
    starts_item = prev_token.isin("select", "distinct", "all", ",")
    is_star = is_top & starts_item & ((token == "*") | token.endswith(".*"))
    is_column = (is_name & ~is_alias & ~is_non_column_name) | is_star
    is_modifier = token.isin("distinct", "all", "recursive", "lateral")
    is_content = (position != F.col("item")) & ~is_modifier
    # A comma after a join condition continues the FROM list.
    resumes_from = clause.isin("on", "using") & (F.min_by(token, position) == ",")
    column_list_entry = F.when(
        is_name & ~is_top & clause.isin("with", "from", "join"),
        F.struct(position, token),
    )
    # A bare date field could be an interval unit, a function's unit argument or a column, and an
    # identifier in the middle of an expression is syntax.
    is_ambiguous_name = (
        token.isin(DATE_FIELDS) & (prev_token == "(") & (next_token == ",")
    ) | (is_alias & ~is_top & ~prev_token.isin("as", "current"))
    in_expression_clause = ~clause.isin(
        "with", "from", "join", "limit", "offset", "fetch"
    )
    is_window_name = ((clause == "window") & is_top) | (
        F.col("earlier").isin("over", "as") & (prev_token == "(")
    )
    is_reference = is_column & in_expression_clause & ~is_window_name
    is_interval_unit = (F.col("earlier") == "interval") & token.isin(DATE_FIELDS)
    is_ambiguous = (is_name & token.contains("{{")) | (
        (is_ambiguous_name & ~is_interval_unit)
        | (is_alias & is_top & (clause != "select") & ~is_interval_unit)
        | (is_name & prev_token.isin("asc", "desc"))
    )
    is_unsupported_token = (
        (~token.rlike(f"[{WORD_CHARS}]|(?s:..)") & ~token.isin(*_KNOWN_SYMBOLS))
        | ((token == "[") & ~follows_value & (prev_token != "array"))
        | ((next_token == "") & (F.col("depth") != 0))
        | (
            is_top
            & token.isin(
                "insert", "update", "delete", "values", "into", "apply", "only"
            )
        )
        | (
            token.isin(SET_OPERATORS)
            & (~is_top | (prev_token == "*") | prev_token.endswith(".*"))
        )
        | (F.concat_ws(" ", prev_token, token) == "distinct on")
        | ((clause == "select") & is_ambiguous_name)
        | (
            (F.col("earlier") == "interval")
            & token.isin(DATE_FIELDS)
            & (clause == "select")
        )
        | ((F.col("earlier") == "extract") & (next_token == "from") & is_column)
    )
    per_block = Window.partitionBy("query", "block")
    per_query = Window.partitionBy("query")
    has_no_subquery = F.size("inners") == 0
    is_unsupported_item = (
        F.col("is_strange")
        | (
            F.col("is_relation")
            & has_no_subquery
            & (F.col("head").isNull() | F.col("has_list"))
        )
        | (F.col("is_relation") & ((F.col("n_aliases") > 1) | (F.size("inners") > 1)))
        | (
            (clause == "select")
            & (F.col("n_aliases") > F.nvl2("last_alias", F.lit(1), F.lit(0)))
        )
        | ((clause == "with") & has_no_subquery)
    )
    # Precompute these: inside a collect aggregate they would be interpreted instead of compiled.
    agg_inputs = {
        "column": F.when((clause == "select") & is_column, token),
        "reference": F.when(is_reference, token),
        "listed": column_list_entry,
        "is_strange": is_unsupported_token,
    }
    return (
        _with_token_roles(tokens.filter((token != ";") | (next_token != "")))
        .withColumns(agg_inputs)
        .groupBy("query", "block", "branch", "item", "clause")
        .agg(
            (clause.isin("from", "join") | resumes_from).alias("is_relation"),
            F.min_by(F.when(is_name, token), F.when(is_content, position)).alias(
                "head"
            ),
            F.min_by(token, F.when(is_top & is_alias, position)).alias("first_alias"),
            F.max_by(F.when(is_alias, token), position).alias("last_alias"),
            F.count_if(is_top & is_alias).alias("n_aliases"),
            F.count_if(is_content).alias("n_tokens"),
            F.collect_set("column").alias("columns"),
            F.collect_set("reference").alias("references"),
            F.bool_or(is_ambiguous & in_expression_clause).alias("is_doubtful"),
            F.bool_or(token == "lateral").alias("is_lateral"),
            F.sort_array(F.collect_list("listed")).token.alias("column_list"),
            F.collect_set("inner").alias("inners"),
            F.bool_or(token == "recursive").alias("recursive"),
            F.bool_or(token.isin("using", "natural")).alias("merges_columns"),
            F.bool_or(token == "(").alias("has_list"),
            F.bool_or("is_strange").alias("is_strange"),
            F.max(position).alias("end"),
        )
        .withColumns(
            {
                "block_end": F.max("end").over(per_block),
                "recursive": F.bool_or("recursive").over(per_block),
                "merges_columns": F.bool_or("merges_columns").over(per_block),
                "is_understood": F.count_if(is_unsupported_item).over(per_query) == 0,
            }
        )
    )


def _extract_relations(items: DataFrame) -> DataFrame:
    """Map each ``(from_query, from_branch, alias)`` to its ``source`` table or ``inner`` block."""
    ctes = items.filter(F.col("clause") == "with").select(
        "query",
        "head",
        F.array_min("inners").alias("defined"),
        F.when(F.col("recursive"), F.col("item"))
        .otherwise(F.col("end"))
        .alias("visible_from"),
        F.col("block_end").alias("visible_to"),
    )
    in_scope = F.col("item").between(F.col("visible_from"), F.col("visible_to"))
    nearest_cte = F.max(F.when(in_scope, F.col("defined")))
    return (
        items.filter("is_relation")
        .join(ctes, ["query", "head"], "left")
        .groupBy("query", "branch", "item", "head", "first_alias", "inners")
        .agg(F.coalesce(nearest_cte, F.array_min("inners")).alias("inner"))
        .select(
            F.col("query").alias("from_query"),
            F.col("branch").alias("from_branch"),
            F.col("item").alias("relation"),
            F.coalesce("first_alias", _name_part("head", -1)).alias("alias"),
            F.when(F.col("inner").isNull(), F.col("head")).alias("source"),
            "inner",
        )
    )


def _resolve_column_references(items: DataFrame) -> DataFrame:
    """Return each ``reference`` to a ``column`` once per candidate ``source`` or ``inner`` block.

    A row with neither is flagged ``is_lost``: the name might not be a column of any candidate.
    """
    clause = F.col("clause")
    ref_name = F.col("use")
    item = F.col("item")
    per_block = Window.partitionBy("query", "block")
    select_branch = F.when(clause == "select", F.col("branch"))
    first_branch = F.min(select_branch).over(per_block)
    last_branch = F.max(select_branch).over(per_block)
    # The ORDER BY of a set operation resolves against the output names of its first branch.
    is_final_order_by = (clause == "order") & (F.col("branch") == last_branch)
    naming_branch = F.when(is_final_order_by, first_branch).otherwise(F.col("branch"))
    partitioned_items = items.repartition("query").withColumn("naming", naming_branch)
    # Append output names to the references, so that matching names share a window partition.
    ref_entries = F.transform(
        "references", lambda name: make_struct(use=name, is_read=F.lit(True))
    )
    output_entry = F.when(
        clause == "select", make_struct(use=_output_name(), is_read=F.lit(False))
    )
    entries = partitioned_items.filter(~F.col("is_relation")).select(
        "*", F.inline(F.array_append(ref_entries, output_entry))
    )
    is_output_entry = ~F.col("is_read")
    per_name = Window.partitionBy("query", "naming", "use")
    output_match_columns = {
        "alias_at": F.min(
            F.when(is_output_entry & F.isnotnull("last_alias"), item)
        ).over(per_name),
        "is_output": F.bool_or(is_output_entry).over(per_name),
    }
    is_key = (
        clause.isin("group", "order") & ~F.col("has_list") & (F.size("references") == 1)
    )
    is_unqualified = F.col("qualifier").isNull()
    is_supported = F.col("is_understood")
    may_be_non_column = (
        F.col("is_doubtful")
        | (F.col("alias_at") < item).eqNullSafe(True)
        | (F.col("naming") != F.col("branch"))
        | ref_name.isin(DIALECT_KEYWORDS)
    )
    references = (
        entries.dropna(subset="use")
        .withColumns(output_match_columns)
        .filter(F.col("is_read") & ~(is_key & F.col("is_output")))
        .withColumns(
            {"qualifier": _name_part("use", -2), "column": _name_part("use", -1)}
        )
        .select(
            *("query", "branch", "item", "clause", "use", "qualifier", "column"),
            (
                ~is_supported
                | ref_name.contains("{{")
                | (is_unqualified & may_be_non_column)
            ).alias("is_open"),
            ((clause == "select") & (F.size("references") == 1)).alias("is_returned"),
        )
    )

    # A subquery can reference the enclosing SELECT's relations, unless it is a CTE or a
    # non-lateral derived table.
    allows_correlation = (clause != "with") & (
        ~F.col("is_relation") | F.col("is_lateral")
    )
    outer_scopes = items.filter((F.size("inners") > 0) & allows_correlation)
    outer_scopes = outer_scopes.groupBy("query").agg(
        F.collect_list(make_struct(scope="branch", start=item, end="end")).alias(
            "hosts"
        )
    )
    enclosing = F.filter(
        "hosts", lambda span: (item > span["start"]) & (item < span["end"])
    )
    scopes = F.array_append(F.coalesce(enclosing["scope"], F.array()), F.col("branch"))
    scoped_refs = references.join(outer_scopes, "query", "left").withColumn(
        "scope", F.explode(scopes)
    )
    relation = F.col("relation")
    scope = F.col("scope")
    is_using_key = clause == "using"
    join_conditions = [
        F.col("query") == F.col("from_query"),
        _equals_within_query("scope", "from_branch"),
        is_unqualified | (F.col("qualifier") == F.col("alias")),
        ~is_using_key | (relation < item),
    ]
    per_reference = Window.partitionBy("query", "item", "use")
    nearest_scope = F.coalesce(
        F.max("from_branch").over(per_reference), F.col("branch")
    )
    # Assume that a subquery returns its own column, even if an outer column has the same name.
    may_be_correlated = (
        is_unqualified & ~is_using_key & ~F.col("is_returned") & relation.isNotNull()
    )
    # A USING column must exist on both sides: in the right relation and in one of the earlier ones.
    is_right_side = is_using_key & relation.eqNullSafe(
        F.max("relation").over(per_reference)
    )
    matches = (
        scoped_refs.join(_extract_relations(items), join_conditions, "left")
        .withColumns({"nearest": nearest_scope, "is_right": is_right_side})
        .filter(scope.eqNullSafe(F.col("nearest")) | may_be_correlated)
    )
    may_be_unresolved = (
        relation.isNull() | F.col("is_open") | ref_name.eqNullSafe(F.col("alias"))
    )
    unresolved_flags = F.array_distinct(
        F.array(relation.isNull(), F.coalesce(may_be_unresolved, F.lit(True)))
    )
    candidates = matches.withColumn("is_lost", F.explode(unresolved_flags)).select(
        *("query", "item", "column", "is_lost"),
        F.concat_ws(" ", "item", "use", "is_right").alias("reference"),
        *(
            F.when(~F.col("is_lost"), F.col(name)).alias(name)
            for name in ("source", "inner")
        ),
    )
    unparsed = items.filter(
        ~is_supported | (F.col("is_doubtful") & ~F.col("is_relation"))
    )
    unparsed = unparsed.select(
        "query", F.lit("").alias("reference"), F.lit(True).alias("is_lost")
    )
    return candidates.unionByName(unparsed.distinct(), allowMissingColumns=True)


def _with_token_roles(tokens: DataFrame) -> DataFrame:
    token = F.col("token")
    prev_token = F.col("previous")
    non_value_keywords = [*CLAUSE_KEYWORDS, *CONNECTIVE_KEYWORDS, *_OPERATOR_PHRASES]
    is_name = token.rlike(r'\A(?:[\p{L}_"]|\{\{)') & ~token.isin(
        non_value_keywords + VALUE_KEYWORDS
    )
    follows_value = prev_token.rlike(rf"[{WORD_CHARS}'\")}}\]]\z") & ~prev_token.isin(
        non_value_keywords
    )
    is_alias = F.col("is_name") & ((prev_token == "as") | F.col("follows_value"))
    roles = {"is_name": is_name, "follows_value": follows_value}
    return tokens.withColumns(roles).withColumn("is_alias", is_alias)


def _output_name() -> Column:
    """Return the output column name of a select item, or null if it has none."""
    bare_column_name = F.when(
        F.col("n_tokens") == 1, _name_part(F.get("columns", 0), -1)
    )
    return F.coalesce("last_alias", bare_column_name)


def _get_select_inputs(items: DataFrame) -> DataFrame:
    """Return the inputs of each block's select items: a ``column`` of ``source`` or ``inner``.

    ``order`` is the sort key for a branch's outputs, and ``is_open`` flags a ``*`` over a block.
    """
    column_lists = items.filter(F.size("column_list") > 0).select(
        F.col("query").alias("of_query"),
        F.array_min("inners").alias("of_block"),
        "column_list",
    )
    same_block = (F.col("query") == F.col("of_query")) & _equals_within_query(
        "block", "of_block"
    )
    outputs = (
        items.filter(F.col("clause") == "select")
        .drop("column_list")
        .repartition("query")
        .join(column_lists, same_block, "left")
        .withColumn("own_name", _output_name())
    )
    common_columns = ["query", "block", "branch", "own_name", "column_list"]
    subquery_inputs = outputs.select(
        *common_columns,
        F.array("item").alias("order"),
        F.explode("inners").alias("inner"),
        F.lit("*").alias("column"),
        (~F.col("is_understood")).alias("ambiguous"),
        F.lit(False).alias("is_open"),
        F.lit(None).cast("int").alias("inner_position"),
    )

    # An unqualified column may come from any relation of its own SELECT. A qualifier that matches
    # none of those relations refers to an enclosing query.
    ref_name = F.explode_outer("columns").alias("use")
    references = outputs.select(
        *common_columns, "item", "is_understood", "merges_columns", ref_name
    )
    qualifier = F.col("qualifier")
    same_branch = F.col("branch") == F.col("from_branch")
    matches_relation = F.col("use").isNotNull() & F.nvl2(
        qualifier, qualifier == F.col("alias"), same_branch
    )
    per_reference = Window.partitionBy("query", "item", "use")
    is_star = F.col("own_name").eqNullSafe("*")
    is_star_over_block = is_star & (F.count("inner").over(per_reference) > 0)
    has_multiple_matches = F.count("*").over(per_reference) > 1
    is_ambiguous = has_multiple_matches & (
        ~is_star | is_star_over_block & F.col("merges_columns")
    )
    sort_key = F.array_compact(
        F.array("item", F.when(is_star_over_block, F.col("relation")))
    )
    is_unresolved = F.col("use").isNotNull() & F.col("relation").isNull()
    column_inputs = (
        references.withColumn("qualifier", _name_part("use", -2))
        .join(
            _extract_relations(items),
            (F.col("query") == F.col("from_query")) & matches_relation,
            "left",
        )
        .withColumn(
            "nearness", F.rank().over(per_reference.orderBy(same_branch.desc()))
        )
        .filter(F.col("nearness") == 1)
        .select(
            *common_columns,
            sort_key.alias("order"),
            "source",
            "inner",
            _name_part("use", -1).alias("column"),
            (is_ambiguous | is_unresolved | ~F.col("is_understood")).alias("ambiguous"),
            (is_star & F.col("inner").isNotNull()).alias("is_open"),
        )
    )
    return column_inputs.unionByName(subquery_inputs, allowMissingColumns=True)


def _expand_stars(select_inputs: DataFrame) -> DataFrame:
    """Expand each ``*`` over a block into that block's outputs, innermost first, and number them.

    Only queries that still have such a ``*`` are processed in the next iteration.
    """
    n_pending, finished = None, []
    while True:
        numbered, metrics = materialize_and_measure(
            _number_outputs(select_inputs), n=F.count_if("is_open")
        )
        if metrics["n"] in (0, n_pending):
            return reduce(DataFrame.union, finished, numbered)
        n_pending = metrics["n"]
        finished.append(numbered.filter(~F.col("is_waiting")))
        numbered = numbered.filter("is_waiting")
        output_struct = F.struct("position", "name").alias("output")
        resolved = numbered.filter("is_settled").select(
            "query", "block", F.lit(True), output_struct
        )
        resolved = resolved.toDF("query", "inner", "is_open", "output").distinct()
        column_updates = {
            "order": F.array_append("order", F.col("output.position")),
            "own_name": F.col("output.name"),
            "column": F.col("output.name"),
            "inner_position": F.col("output.position"),
            "is_open": F.lit(False),
        }
        expanded = numbered.join(
            resolved, ["query", "inner", "is_open"], "left"
        ).withColumns(
            {
                name: F.nvl2("output", value, F.col(name))
                for name, value in column_updates.items()
            }
        )
        select_inputs = expanded.select(select_inputs.columns)


def _number_outputs(select_inputs: DataFrame) -> DataFrame:
    """Add each output's ``position`` and ``name`` and, for a ``*``, the block's output ``names``.

    Names come from the block's column list, falling back to the first branch of a set operation.
    Both match by position, so a ``*`` of unknown width flags the block as ``misaligned``.
    """
    is_star = F.col("own_name").eqNullSafe("*")
    declared_name = F.when(~is_star, F.try_element_at("column_list", "position"))
    per_block, per_branch = (
        Window.partitionBy("query", scope) for scope in ("block", "branch")
    )
    per_position = Window.partitionBy("query", "block", "position").orderBy("branch")
    has_branches = F.min("branch").over(per_block) != F.max("branch").over(per_block)
    is_leading_star = is_star & (F.col("position") == 1)
    matches_by_position = has_branches & ~F.bool_and(is_leading_star).over(per_block)
    return (
        select_inputs.repartition("query")
        .withColumn("position", F.dense_rank().over(per_branch.orderBy("order")))
        .withColumn(
            "is_waiting", F.bool_or("is_open").over(Window.partitionBy("query"))
        )
        .withColumn(
            "name", F.first(F.coalesce(declared_name, "own_name")).over(per_position)
        )
        .withColumns(
            {
                "names": F.when(
                    F.col("name") == "*", F.collect_set("name").over(per_block)
                ),
                "is_settled": ~F.bool_or("is_open").over(per_block),
                "misaligned": F.bool_or(is_star).over(per_block)
                & (matches_by_position | F.col("column_list").isNotNull()),
            }
        )
    )


def _trace_to_sources(select_inputs: DataFrame) -> DataFrame:
    """Trace the outer block's outputs through nested blocks to their source tables, if any."""
    target, name = F.col("wanted"), F.col("name")
    matches_star = (name == "*") & ~F.array_contains("names", target)
    matches_name = (target == "*") | (name == target) | matches_star
    matches_target = F.nvl2(
        "wanted_position", F.col("wanted_position") == F.col("position"), matches_name
    )
    same_block = (F.col("query") == F.col("in_query")) & (
        F.col("in_block") == F.col("block")
    )
    n_stars = F.count_if(F.col("own_name") == "*").over(
        Window.partitionBy("query", "branch")
    )
    is_ambiguous_star = (name == "*") & (target != "*") & (F.col("n_stars") > 1)
    is_uncertain = (
        F.col("ambiguous") | F.col("misaligned") | is_ambiguous_star.eqNullSafe(True)
    )
    source_column = F.when((name == "*") & (F.col("column") == "*"), target).otherwise(
        F.col("column")
    )

    def select_lineage(matches: DataFrame) -> DataFrame:
        return matches.select(
            "query",
            F.col("output_position").alias("position"),
            "output_column",
            "source",
            "inner",
            "inner_position",
            source_column.alias("column"),
            F.coalesce(F.col("certain") & ~is_uncertain, F.lit(False)).alias("certain"),
        )

    seed_columns = {
        "output_position": F.col("position"),
        "output_column": name,
        "n_stars": F.lit(0),
    }
    seed_columns |= {"wanted": F.lit("*"), "certain": ~F.col("is_open")}
    frontier = select_lineage(
        select_inputs.filter(F.col("block") == _OUTER_BLOCK).withColumns(seed_columns)
    )
    nested = select_inputs.filter(F.col("block") != _OUTER_BLOCK).withColumn(
        "n_stars", n_stars
    )
    nested_inputs = nested.withColumnRenamed("query", "in_query")
    frontiers = []
    while True:
        frontier, metrics = materialize_and_measure(frontier, n_open=F.count("inner"))
        frontiers.append(frontier)
        visited = reduce(DataFrame.union, frontiers)
        if not metrics["n_open"]:
            return visited.filter(F.col("inner").isNull())
        pending = frontier.dropna(subset="inner").withColumnsRenamed(
            {
                "position": "output_position",
                "inner": "in_block",
                "inner_position": "wanted_position",
                "column": "wanted",
            }
        )
        matches = pending.drop("source").join(
            nested_inputs, same_block & matches_target, "left"
        )
        # Exclude visited rows so that the traversal terminates on recursive CTEs.
        frontier = select_lineage(matches).subtract(visited.dropna(subset="inner"))


def _equals_within_query(left: str, right: str) -> Column:
    """Test equality without adding a join key, as ``==`` would, to keep a query's rows together."""
    return F.col(left).between(F.col(right), F.col(right))


def _nesting_depth(condition: Column) -> Column:
    """Count the enclosing parentheses that satisfy ``condition``; a pair does not enclose itself."""
    opens, closes = (condition & (F.col("token") == paren) for paren in "()")
    return F.sum(opens.cast("int") - closes.cast("int")).over(
        _running_window()
    ) - opens.cast("int")


def _token_window(*keys: str) -> WindowSpec:
    return Window.partitionBy("query", *keys).orderBy("at")


def _running_window(*keys: str) -> WindowSpec:
    return _token_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _last_non_null(value: Column, *keys: str) -> Column:
    return F.last(value, ignorenulls=True).over(_running_window(*keys))


def _name_part(name: Column | str, index: int) -> Column:
    """Return the part of a dotted name at a negative ``index``, or null if out of range."""
    return F.try_element_at(find_all(name, rf"{NAME_PART}|\*"), F.lit(index))
