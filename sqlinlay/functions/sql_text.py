"""Canonicalize, classify and format SQL text, and extract the tables it references.

No dialect is assumed. Text is scanned once, left to right, into quoted strings, placeholders,
comments and plain text. Segments do not nest, and an unclosed delimiter is treated as plain text.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlinlay.functions.text import (
    NON_SPACE,
    SPACE,
    WORD,
    WORD_CHARS,
    ColumnOrName,
    at_word_start,
    built_once,
    to_column,
    count_where,
    digest,
    find_all,
    let,
    make_struct,
    strip,
    replace_literals,
)

SINGLE_QUOTED = "'[^']*+'"
DOUBLE_QUOTED = '"[^"]*+"'
PLACEHOLDER = r"(?>\{\{(?s:.*?)\}\})"
LINE_COMMENT = r"--[^\r\n]*+"
BLOCK_COMMENT = r"(?>/\*(?s:.*?)\*/)"
COMMENT = f"{LINE_COMMENT}|{BLOCK_COMMENT}"
NON_CODE = f"{SINGLE_QUOTED}|{DOUBLE_QUOTED}|{PLACEHOLDER}|{COMMENT}"

# Keywords that start a read query, and punctuation around which whitespace is insignificant.
READ_KEYWORDS = ("select", "with")
UNSPACED_PUNCTUATION = ",()=<>+/"

# The house style uppercases both groups and starts a new line before each clause keyword.
INLINE_KEYWORDS = ("select", "with", "as", "join", "on", "and", "or", "by")
CLAUSE_KEYWORDS = ("from", "where", "group", "having", "order", "limit", "union")

NAME_PART = f"(?:{WORD}++|(?:{DOUBLE_QUOTED})++|{PLACEHOLDER})"
DOTTED_NAME = rf"{NAME_PART}(?:\.{NAME_PART})*+"

_OPENING_CHARS = "'\"{/-"
# Unicode noncharacters used as sentinels to mask "{" and "*" in unclosed placeholders and comments.
_HIDDEN_BRACE, _HIDDEN_STAR = "\ufdd0", "\ufdd1"
_SPACE_OR_COMMENTS = f"(?:{SPACE}++|{COMMENT})*+"
_SOURCE_KEYWORD = at_word_start("(?i:from|join)") + f"(?!{WORD})"
# Matches through the next FROM or JOIN; group 1 captures the following name in a lookahead.
_NEXT_SOURCE_PATTERN = (
    f"(?:[^fFjJ{_OPENING_CHARS}]++|{NON_CODE}|(?!{_SOURCE_KEYWORD}).)*+"
    f"(?:{_SOURCE_KEYWORD}{_SPACE_OR_COMMENTS}(?=({DOTTED_NAME})|))?"
)


@built_once
def canonical(sql: ColumnOrName) -> Column:
    """Normalize SQL for comparison, ignoring whitespace and case outside quotes and placeholders.

    The newline that ends a line comment is kept, since it determines what is commented out.
    """

    def normalize_text(text: Column) -> Column:
        punctuation = f"[{UNSPACED_PUNCTUATION}]"
        collapsed = F.regexp_replace(F.lower(text), f"{SPACE}+", " ")
        return F.regexp_replace(
            collapsed, f" (?:(?={punctuation})|(?<={punctuation} ))", ""
        )

    def normalize_segment(segment: Column) -> Column:
        padding_pattern = rf"(?<=\A\{{\{{){SPACE}++|{SPACE}++(?=\}}\}}\z)"
        return (
            F.when(segment.startswith("'") | segment.startswith('"'), segment)
            .when(
                segment.startswith("{{"), F.regexp_replace(segment, padding_pattern, "")
            )
            .when(
                segment.startswith("--"),
                F.concat(F.rtrim(normalize_text(segment)), F.lit("\n")),
            )
            .otherwise(normalize_text(segment))
        )

    unquoted_pattern = (
        f"(?:[^{_HIDDEN_BRACE}{_OPENING_CHARS}]++|{BLOCK_COMMENT}|/|-(?!-))++"
    )
    segment_pattern = f"{unquoted_pattern}|{SINGLE_QUOTED}|{DOUBLE_QUOTED}|{PLACEHOLDER}|{LINE_COMMENT}{SPACE}*+|."
    return F.btrim(
        F.array_join(
            F.transform(_find_all_linear(sql, segment_pattern), normalize_segment), ""
        ),
        F.lit(" \n"),
    )


def canonical_digest(sql: ColumnOrName) -> Column:
    """Hash the canonical form so that comparisons do not shuffle the full SQL text."""
    return digest(canonical(sql))


def unquoted(name: Column) -> Column:
    """Unquote one part of a canonical name, giving the identifier as the database stores it."""
    return replace_literals(F.regexp_replace(name, r'\A"|"\z', ""), {'""': '"'})


def first_word(sql: ColumnOrName) -> Column:
    """Return the lowercased word after any leading whitespace and comments, or an empty string."""
    return F.lower(F.regexp_extract(sql, rf"\A{_SPACE_OR_COMMENTS}({WORD}*+)", 1))


def is_read_query(sql: ColumnOrName) -> Column:
    """Check whether the statement starts with SELECT or WITH. This does not prove it is read-only."""
    return first_word(sql).isin(*READ_KEYWORDS)


@built_once
def house_style(sql: ColumnOrName) -> Column:
    """Format SQL with uppercase keywords, clauses on new lines and a single trailing newline.

    Returns null if the SQL has an unclosed quote.
    """
    keywords = INLINE_KEYWORDS + CLAUSE_KEYWORDS
    keyword_pattern = f"(?i:{'|'.join(keywords)})(?!{WORD})"
    clause_pattern = f"(?i:{'|'.join(CLAUSE_KEYWORDS)})(?!{WORD})"

    def format_segment(segment: Column) -> Column:
        with_newlines = F.regexp_replace(
            segment, f"(?s){SPACE}(?<!{SPACE}.){SPACE}*+(?={clause_pattern})", "\n"
        )
        chunks = F.transform(
            find_all(
                with_newlines,
                f"{keyword_pattern}|(?:[^{WORD_CHARS}]++|(?!{keyword_pattern}){WORD}++)++",
            ),
            lambda chunk: F.when(
                F.lower(chunk).isin(*keywords), F.upper(chunk)
            ).otherwise(chunk),
        )
        is_verbatim = F.substring(segment, 1, 1).isin(*_OPENING_CHARS)
        return F.when(is_verbatim, segment).otherwise(F.array_join(chunks, ""))

    return let(
        _find_all_linear(sql, f"[^{_HIDDEN_BRACE}{_OPENING_CHARS}]++|{NON_CODE}|."),
        lambda segments: F.when(
            ~F.arrays_overlap(segments, F.lit(["'", '"'])),
            F.concat(
                strip(F.array_join(F.transform(segments, format_segment), "")),
                F.lit("\n"),
            ),
        ),
    )


@built_once
def fill_placeholders(sql: ColumnOrName, values: ColumnOrName) -> Column:
    """Substitute a map's non-null values verbatim and return ``(bound_sql, n_bound, n_unbound)``."""

    def resolve_segment(segment: Column) -> Column:
        is_placeholder = segment.startswith("{{") & segment.endswith("}}")
        name = segment.substr(F.lit(3), F.length(segment) - 4)
        value = F.when(is_placeholder, F.try_element_at(values, name))
        return make_struct(text=segment, is_slot=is_placeholder, value=value)

    return let(
        F.transform(
            find_all(sql, rf"[^{{]++|{PLACEHOLDER}|\{{\{{(?s:.*+)|\{{"), resolve_segment
        ),
        lambda segments: make_struct(
            bound_sql=F.array_join(
                F.transform(segments, lambda s: F.coalesce(s.value, s.text)), ""
            ),
            n_bound=count_where(segments, lambda s: s.value.isNotNull()),
            n_unbound=count_where(segments, lambda s: s.is_slot & s.value.isNull()),
        ),
    )


def row_count_query(sql: ColumnOrName) -> Column:
    """Build a query that counts the rows of ``sql``. Returns null for multi-statement SQL."""
    statement_pattern = (
        rf"\A(?:[^;{_OPENING_CHARS}]++|{NON_CODE}|[^;])*+(?=;?{_SPACE_OR_COMMENTS}\z)"
    )
    subquery = F.regexp_substr(sql, F.lit(statement_pattern))
    return F.concat(
        F.lit("SELECT count(*) FROM (\n"), subquery, F.lit("\n) AS refreshed")
    )


@built_once
def sources(sql: ColumnOrName) -> Column:
    """Return the canonical table names after FROM and JOIN, keeping duplicates and excluding CTEs."""
    table_names = F.transform(
        F.array_remove(_find_all_linear(sql, _NEXT_SOURCE_PATTERN, 1), ""), canonical
    )
    return let(
        _extract_cte_names(sql),
        lambda cte_names: F.filter(
            table_names, lambda name: ~F.array_contains(cte_names, name)
        ),
    )


def rename_sources(sql: ColumnOrName, renames: Mapping[str, str]) -> Column:
    """Rename the :func:`sources` listed in ``renames`` and return ``(new_sql, n_replaced)``."""
    old_names = F.transform(F.lit(list(renames)).cast("array<string>"), canonical)
    rename_map = F.map_from_arrays(
        old_names, F.lit(list(renames.values())).cast("array<string>")
    )

    def build_edits(scope: Column) -> Column:
        def build_edit(segment: Column, name: Column) -> Column:
            new_name = let(
                canonical(name),
                lambda old_name: F.when(
                    ~F.array_contains(scope.own, old_name),
                    F.try_element_at(scope.new_names, old_name),
                ),
            )
            remainder = F.substr(segment, F.length(name) + 1)
            return make_struct(before=segment, after=F.concat(new_name, remainder))

        # Each segment starts with the name captured by the previous segment's lookahead.
        leading_names = F.concat(
            F.lit([""]), _find_all_linear(sql, _NEXT_SOURCE_PATTERN, 1)
        )
        return F.zip_with(
            _find_all_linear(sql, _NEXT_SOURCE_PATTERN), leading_names, build_edit
        )

    return let(
        let(
            make_struct(own=_extract_cte_names(sql), new_names=rename_map), build_edits
        ),
        lambda edits: make_struct(
            new_sql=F.array_join(
                F.transform(edits, lambda e: F.coalesce(e.after, e.before)), ""
            ),
            n_replaced=count_where(edits, lambda e: e.after.isNotNull()),
        ),
    )


def tokens(sql: ColumnOrName) -> Column:
    """Tokenize SQL into words and single non-word characters, dropping whitespace."""
    return find_all(sql, f"{WORD}++|{NON_SPACE}")


def tokenize_with_whitespace(sql: ColumnOrName) -> Column:
    """Tokenize SQL for editing, keeping each token's leading whitespace.

    Names, numbers, operators and quoted strings are not split, and line comments keep their newline.
    """
    token_pattern = (
        rf"{LINE_COMMENT}(?:\r\n?|\n)|(?:{SINGLE_QUOTED})++|{DOTTED_NAME}|{BLOCK_COMMENT}"
        f"|[<>=!|:]++|{NON_SPACE}"
    )
    return _find_all_linear(
        F.concat(sql, F.lit("\n")), rf"\G{SPACE}*+(?:{token_pattern})"
    )


def shingles(sql: ColumnOrName, width: int = 3) -> Column:
    """Return the distinct 64-bit hashes of all n-grams of ``width`` consecutive tokens."""

    def hash_ngrams(sql_tokens: Column) -> Column:
        start_tokens = F.slice(
            sql_tokens, 1, F.greatest(F.size(sql_tokens) - (width - 1), F.lit(0))
        )
        return F.transform(
            start_tokens,
            lambda _, i: F.xxhash64(*(sql_tokens[i + k] for k in range(width))),
        )

    return F.array_distinct(let(tokens(sql), hash_ngrams))


def _extract_cte_names(sql: ColumnOrName) -> Column:
    """Return canonical common table expression (CTE) names, taken to be any name before ``AS (``."""
    cte_pattern = rf"({NAME_PART})(?={_SPACE_OR_COMMENTS}(?i:as){_SPACE_OR_COMMENTS}\()"
    next_cte_pattern = (
        f"(?:(?!{cte_pattern})(?:{WORD}++|{NON_CODE}|(?s:.)))*+({NAME_PART})?"
    )
    matches = _find_all_linear(sql, next_cte_pattern, 2)
    may_have_cte = to_column(sql).rlike(rf"(?i:as){_SPACE_OR_COMMENTS}\(")
    names = F.transform(F.array_remove(matches, ""), canonical)
    return F.when(may_have_cte, names).otherwise(F.array())


def _find_all_linear(sql: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Run :func:`find_all` in linear time for a pattern that matches placeholders and comments.

    Each opening delimiter after the last closing one would trigger a scan to the end of the text,
    so those are masked during matching. Text that already contains the sentinels is not masked.
    """

    def mask_unclosed(
        text: Column, open_delim: str, close_delim: str, sentinel: str
    ) -> Column:
        tail = F.substring_index(text, close_delim, -1)
        head = F.left(text, F.length(text) - F.length(tail))
        return F.concat(head, replace_literals(tail, {open_delim: sentinel}))

    def find_matches(text: Column) -> Column:
        has_unclosed = F.substring_index(text, "}}", -1).contains("{{")
        has_unclosed |= F.substring_index(text, "*/", -1).contains("/*")
        should_mask = (
            has_unclosed & ~text.contains(_HIDDEN_BRACE) & ~text.contains(_HIDDEN_STAR)
        )
        masked_text = let(
            mask_unclosed(text, "{", "}}", _HIDDEN_BRACE),
            lambda brace_masked: mask_unclosed(
                brace_masked, "/*", "*/", f"/{_HIDDEN_STAR}"
            ),
        )
        unmasked_matches = F.transform(
            find_all(masked_text, pattern, group),
            lambda segment: replace_literals(
                segment, {_HIDDEN_BRACE: "{", _HIDDEN_STAR: "*"}
            ),
        )
        return F.when(should_mask, unmasked_matches).otherwise(
            find_all(text, pattern, group)
        )

    return let(sql, find_matches)
