"""Locate, decode and re-encode the SQL of native-query calls in model text.

A call looks like ``Value.NativeQuery(source, "SELECT ... " & name & " ...", options)``. Its SQL
is the second argument, and each non-literal operand is decoded as a ``{{name}}`` placeholder.

A regex fast path parses typical calls, whose brackets nest only a few levels deep. The fallback
tokenizes the text's brackets and commas once and sorts them by depth. Every repeated group is
possessive, so long texts cannot overflow the stack.
"""

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlinlay.functions.text import (
    SPACE,
    SPACE_CHARS,
    WORD,
    ColumnOrName,
    built_once,
    to_column,
    find_all,
    let,
    make_struct,
    strip,
    replace_literals,
    normalize_newlines,
)

# Syntax defined by the model format: the function name, string escapes and fenced blocks.
CALL_NAME = "Value.NativeQuery"
LINE_ESCAPE = "#(lf)"
ESCAPES = {LINE_ESCAPE: "\n", "#(cr)": "\r", "#(tab)": "\t"}
FENCE_PATTERN = f"(?i)source{SPACE}*={SPACE}*```"
FENCE_INDENT = "\t\t\t\t"
VARIABLE_PATTERN = f"[A-Za-z_]{WORD}*"

_SHALLOW_DEPTH = 4

_STRING = '"[^"]*+"'
_BRACKETS = r"()\[\]{}"
_SHALLOW_GROUP = reduce(
    lambda inner, _: rf'[(\[{{](?:[^"{_BRACKETS}]++|{_STRING}|{inner})*+[)\]}}]',
    range(_SHALLOW_DEPTH),
    "(?!)",
)
_SHALLOW_ARGUMENT = f'(?:{_STRING}|[^",{_BRACKETS}]++|{_SHALLOW_GROUP})*+'


def has_call(text: ColumnOrName) -> Column:
    """Check whether the function name occurs anywhere, including in comments and strings."""
    return to_column(text).contains(CALL_NAME)


@built_once
def call_sites(text: ColumnOrName) -> Column:
    """Return one ``(status, offset, argument, call_idx)`` per occurrence of the function name.

    ``status`` is ``found``, ``no_argument`` or ``malformed``. For a found call, ``argument`` is
    the untrimmed second argument, which starts ``offset`` characters after the name.
    """
    name_pattern = re.escape(CALL_NAME)
    prefix_pattern = rf"[^(]*+\({_SHALLOW_ARGUMENT},"
    shallow_sites = F.zip_with(
        find_all(text, f"{name_pattern}(?=({prefix_pattern})|)", 1),
        find_all(
            text, f"{name_pattern}(?={prefix_pattern}({_SHALLOW_ARGUMENT})[,)]|)", 1
        ),
        lambda prefix, argument: F.when(
            argument != "", _make_call_site("found", F.length(prefix), argument)
        ),
    )

    def apply_fallback(sites: Column) -> Column:
        fallback_sites = F.when(F.exists(sites, F.isnull), _parse_sites_by_depth(text))
        return F.coalesce(fallback_sites, sites)

    return F.transform(
        let(shallow_sites, apply_fallback),
        lambda site, i: site.withField("call_idx", i),
    )


@built_once
def calls(text: ColumnOrName) -> Column:
    """Return every call as ``(call_idx, status, offset, arg_len, sql_text, placeholders)``.

    ``sql_text`` is null unless the call was found and its SQL is non-empty.
    """

    def decode_site(site: Column) -> Column:
        return let(
            decode(site.argument),
            lambda decoded: make_struct(
                call_idx=site.call_idx,
                status=site.status,
                offset=site.offset,
                arg_len=F.length(site.argument),
                sql_text=F.when(decoded.sql_text != "", decoded.sql_text),
                placeholders=decoded.placeholders,
            ),
        )

    return F.transform(call_sites(text), decode_site)


@built_once
def calls_with_sql(text: ColumnOrName) -> Column:
    """Return the :func:`calls` that contain SQL, in order."""
    return F.filter(calls(text), lambda call: call.sql_text.isNotNull())


@built_once
def only_call(text: ColumnOrName) -> Column:
    """Return the single call that contains SQL, or null if there is not exactly one."""
    return let(
        calls_with_sql(text),
        lambda sql_calls: F.when(F.size(sql_calls) == 1, sql_calls[0]),
    )


def argument_position(text: ColumnOrName, call_idx: Column, offset: Column) -> Column:
    """Return the 1-based start position of a call's argument in the full text, in code points."""
    prefix = F.call_function(
        "substring_index", to_column(text), F.lit(CALL_NAME), call_idx + 1
    )
    return F.length(prefix) + offset + (len(CALL_NAME) + 1)


@built_once
def decode(argument: ColumnOrName) -> Column:
    """Decode a string expression into ``(sql_text, placeholders)``."""

    def decode_operand(operand: Column) -> Column:
        content = replace_literals(
            operand.substr(F.lit(2), F.length(operand) - 2), {'""': '"'}
        )
        return F.when(operand.startswith('"'), content).otherwise(
            _wrap("{{", operand, "}}")
        )

    return let(
        _split_operands(argument),
        lambda operands: make_struct(
            sql_text=strip(
                replace_literals(
                    F.array_join(F.transform(operands, decode_operand), ""), ESCAPES
                )
            ),
            placeholders=F.filter(operands, lambda operand: ~operand.startswith('"')),
        ),
    )


def is_fenced(text: ColumnOrName) -> Column:
    """Check whether a model file stores formulas in fenced blocks, which allow multiline strings."""
    return to_column(text).rlike(FENCE_PATTERN)


@built_once
def string_body(sql: ColumnOrName, expressions: ColumnOrName | None = None) -> Column:
    """Encode SQL as the body of a model string, doubling quotes and concatenating placeholders.

    ``{{name}}`` always becomes an operand. Any other content between the braces does so only if it
    is listed in ``expressions``, so that braces in the SQL itself never turn into model code.
    """
    operand_pattern = F.lit(VARIABLE_PATTERN)
    if expressions is not None:
        non_variables = F.filter(
            expressions, lambda expr: ~expr.rlike(rf"\A{VARIABLE_PATTERN}\z")
        )
        escaped_exprs = F.transform(
            non_variables, lambda expr: F.regexp_replace(expr, r"\p{Punct}", r"\\$0")
        )
        operand_pattern = F.concat_ws(
            "|", operand_pattern, F.array_distinct(escaped_exprs)
        )
    placeholder_pattern = _wrap(
        rf"\{{\{{{SPACE}*+(", operand_pattern, rf"){SPACE}*+\}}\}}"
    )
    segment_pattern = F.concat(
        _wrap("((?:[^{]++|(?!", placeholder_pattern, r")\{)*+)"),
        _wrap("(?:", placeholder_pattern, ")?"),
    )

    def encode_segment(literal: Column, expr: Column) -> Column:
        interpolation = F.when(expr != "", _wrap('" & ', expr, ' & "'))
        return F.concat_ws("", replace_literals(literal, {'"': '""'}), interpolation)

    # Group 1 captures the text before a placeholder, and group 3 the placeholder's expression.
    segments = F.zip_with(
        *(F.regexp_extract_all(sql, segment_pattern, group) for group in (1, 3)),
        encode_segment,
    )
    return normalize_newlines(F.array_join(segments, ""))


@built_once
def inline_string(body: ColumnOrName) -> Column:
    """Format a :func:`string_body` on one line, trimming trailing whitespace and escaping newlines."""
    inline_space = rf"[{SPACE}&&[^\n]]"
    trailing_space = f"(?md){inline_space}(?<!{inline_space}.){inline_space}*+$"
    trimmed = F.regexp_replace(_strip_trailing_newline(body), trailing_space, "")
    return _wrap(
        f'"{LINE_ESCAPE}',
        replace_literals(trimmed, {"\n": LINE_ESCAPE}),
        f'{LINE_ESCAPE}"',
    )


@built_once
def fenced_string(body: ColumnOrName) -> Column:
    """Format a :func:`string_body` as indented lines, with the enclosing quotes on separate lines."""
    lines = replace_literals(_strip_trailing_newline(body), {"\n": f"\n{FENCE_INDENT}"})
    indent = F.when(to_column(body) != "", FENCE_INDENT).otherwise("")
    return _wrap('"\n', F.concat(indent, lines), f'\n{FENCE_INDENT}"')


def _make_call_site(
    status: str, offset: Column | None = None, argument: Column | None = None
) -> Column:
    return make_struct(
        status=F.lit(status), offset=F.lit(offset), argument=F.lit(argument)
    )


def _parse_sites_by_depth(text: ColumnOrName) -> Column:
    """Parse all call sites, including deeply nested or truncated ones, tokenizing the text once."""

    def parse_site(segments: Column, open_paren: Column) -> Column:
        def text_between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(segments, start.at + 2, end.at - start.at), "")

        first_delim = F.get(open_paren.inside, 0)
        second_delim = F.get(open_paren.inside, 1)
        argument = let(
            text_between(first_delim, second_delim),
            lambda span: F.left(span, F.length(span) - 1),
        )
        found_site = _make_call_site(
            "found", F.length(text_between(open_paren, first_delim)), argument
        )
        return (
            F.when(first_delim.mark == ")", _make_call_site("no_argument"))
            .when(
                (first_delim.mark == ",") & second_delim.mark.isin(",", ")"), found_site
            )
            .otherwise(_make_call_site("malformed"))
        )

    def parse_sites(segments: Column) -> Column:
        def parse_sites_at_paren(preceding_text: Column, open_paren: Column) -> Column:
            def shift_offset(site: Column, gap: Column) -> Column:
                return site.withField("offset", site.offset + F.length(gap) + 1)

            gaps = find_all(preceding_text, f"(?s){re.escape(CALL_NAME)}(?=(.*+))", 1)
            return F.transform(
                gaps,
                lambda gap: let(
                    parse_site(segments, open_paren),
                    lambda site: shift_offset(site, gap),
                ),
            )

        return F.flatten(
            F.zip_with(
                F.split(text, r"\("),
                _find_argument_delimiters(segments),
                parse_sites_at_paren,
            )
        )

    return let(find_all(text, rf'\G[^",{_BRACKETS}]*+[",{_BRACKETS}]'), parse_sites)


def _find_argument_delimiters(segments: Column) -> Column:
    """For each ``(``, find the first two commas or closing brackets directly ``inside`` it.

    Each segment ends in a quote, comma or bracket. The function name may itself appear in a string,
    so nesting is tracked separately for delimiters after an even and an odd number of quotes.
    """

    def running_counts(delimiters: Column, chars: str) -> Column:
        """Return each delimiter's index and the running count of ``chars``, from two rankings."""
        indices = F.sequence(F.lit(0), F.size(delimiters))
        match_indices = F.filter(
            indices, lambda i: F.lit(chars).contains(F.get(delimiters, i).mark)
        )

        def counts_from_ranks(match_indices: Column) -> Column:
            match_counts = F.transform(
                match_indices, lambda index, rank: F.array(index, rank + 1)
            )
            other_counts = F.transform(
                F.array_except(indices, match_indices),
                lambda index, rank: F.array(index, index - rank),
            )
            return F.slice(
                F.sort_array(F.concat(match_counts, other_counts)),
                1,
                F.size(delimiters),
            )

        return let(match_indices, counts_from_ranks)

    def with_sort_key(key: Column, delim: Column) -> Column:
        return make_struct(key=key, at=delim.at, mark=delim.mark)

    def key_by_quote_parity(delimiters: Column) -> Column:
        keyed = F.zip_with(
            delimiters,
            running_counts(delimiters, '"'),
            lambda delim, count: with_sort_key(count[1] % 2, delim),
        )
        return F.filter(keyed, lambda delim: delim.mark != '"')

    def key_by_depth(delimiters: Column) -> Column:
        def with_depth_key(delim: Column, depth: Column) -> Column:
            return with_sort_key(
                2 * (depth + F.lit(")]}").contains(delim.mark).cast("int")) + delim.key,
                delim,
            )

        depths = F.zip_with(
            running_counts(delimiters, "([{"),
            running_counts(delimiters, ")]}"),
            lambda a, b: a[1] - b[1],
        )
        return F.zip_with(delimiters, depths, with_depth_key)

    def collect_open_parens(delimiters: Column) -> Column:
        def build_open_paren(delim: Column, i: Column) -> Column:
            inner_delims = F.filter(
                F.slice(delimiters, i + 2, 2),
                lambda next_delim: next_delim.key == delim.key,
            )
            return F.when(
                delim.mark == "(", make_struct(at=delim.at, inside=inner_delims)
            )

        return F.array_compact(F.transform(delimiters, build_open_paren))

    delimiters = F.transform(
        segments, lambda segment, i: make_struct(at=i, mark=F.substring(segment, -1, 1))
    )
    for step in key_by_quote_parity, key_by_depth, collect_open_parens:
        delimiters = F.sort_array(let(delimiters, step))
    return delimiters


def _split_operands(argument: ColumnOrName) -> Column:
    """Split a concatenation into trimmed operands, ignoring any ``&`` inside brackets."""
    term_pattern = f'[^"&{_BRACKETS}{SPACE_CHARS}]++|{_STRING}|{_SHALLOW_GROUP}'
    shallow_operands = find_all(
        argument, f"(?:{_STRING})++|(?:{term_pattern})(?:{SPACE}*+(?:{term_pattern}))*+"
    )
    is_deep = ~to_column(argument).rlike(rf"\A{_SHALLOW_ARGUMENT}\z")
    return F.when(is_deep, _split_operands_by_depth(argument)).otherwise(
        shallow_operands
    )


def _split_operands_by_depth(argument: ColumnOrName) -> Column:
    def consume_segment(state: Column, segment: Column) -> Column:
        brackets = F.regexp_replace(segment, f'{_STRING}|[^"{_BRACKETS}]++', "")
        depth = (
            state.depth
            + 2 * F.length(F.translate(brackets, ")]}", ""))
            - F.length(brackets)
        )
        pending = F.concat(state.pending, segment)
        operands = F.concat(
            state.done, find_all(pending, f"(?s)\\A.*[^&{SPACE_CHARS}]")
        )
        return let(
            depth,
            lambda new_depth: F.when(
                new_depth > 0,
                make_struct(done=state.done, pending=pending, depth=new_depth),
            ).otherwise(make_struct(done=operands, pending=F.lit(""), depth=new_depth)),
        )

    up_to_ampersand = f'(?:{_STRING})++|[^"&{SPACE_CHARS}](?:[^"&]++|{_STRING})*+'
    segments = find_all(argument, f"(?:{up_to_ampersand})[&{SPACE_CHARS}]*+")
    initial_state = make_struct(
        done=F.array().cast("array<string>"), pending=F.lit(""), depth=F.lit(0)
    )
    return F.aggregate(
        segments, initial_state, consume_segment, lambda state: state.done
    )


def _wrap(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _strip_trailing_newline(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\n\z", "")
