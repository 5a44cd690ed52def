"""Parameter declarations, the lines like ``expression url = "host"`` of a parameter file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlinlay.functions.text import (
    ColumnOrName,
    built_once,
    find_all,
    let,
    value_counts,
    make_struct,
    replace_literals,
)

# Names of a model's connection parameters.
URL = "url"
DATABASE = "database"

_STRING_LITERAL = r'"(?:[^"\n]++|"")*+"'


@built_once
def parameters(text: ColumnOrName) -> Column:
    """Return one ``(name, value, n_declared)`` struct per declared name.

    The value comes from the first declaration and is null unless it is a string literal.
    """
    pattern = f"{_declaration_prefix_pattern('([A-Za-z0-9_]++)')}({_STRING_LITERAL})?"

    def build_parameter(matches: Column, name_count: Column) -> Column:
        first_pos = F.array_position(matches.names, name_count.value).cast("int")
        literal = F.element_at(matches.literals, first_pos)
        content = replace_literals(
            F.regexp_extract(literal, '(?s)"(.*)"', 1), {'""': '"'}
        )
        return make_struct(
            name=name_count.value,
            value=F.when(literal != "", content),
            n_declared=name_count.n,
        )

    return let(
        make_struct(
            names=find_all(text, pattern, 1), literals=find_all(text, pattern, 2)
        ),
        lambda matches: F.transform(
            value_counts(matches.names),
            lambda name_count: build_parameter(matches, name_count),
        ),
    )


def values(text: ColumnOrName) -> Column:
    """Return a map from parameter name to value, which is empty for null text."""
    entries = F.transform(
        parameters(text), lambda param: F.struct(param["name"], param.value)
    )
    return F.map_from_entries(F.coalesce(entries, F.array()))


@built_once
def connection_template(text: ColumnOrName) -> Column:
    """Split the text around its two connection literals, for :func:`render_connection_template`.

    Returns null if either parameter is undeclared or not a string literal. Splitting first ensures
    that one value is never mistaken for a declaration while the other is being substituted.
    """

    def find_literal_span(name: str) -> Column:
        pattern = (
            rf"\A((?>(?s:.*?){_declaration_prefix_pattern(name)}))({_STRING_LITERAL})"
        )
        return make_struct(
            start=F.length(F.regexp_extract(text, pattern, 1)),
            end=F.length(F.regexp_extract(text, pattern, 0)),
            parameter=F.lit(name),
        )

    def split_around_spans(spans: Column) -> Column:
        first_span, second_span = spans[0], spans[1]
        template = make_struct(
            head=F.left(text, first_span.start),
            upper=first_span.parameter,
            middle=F.substr(
                text, first_span.end + 1, second_span.start - first_span.end
            ),
            lower=second_span.parameter,
            tail=F.substr(text, second_span.end + 1),
        )
        return F.when(first_span.end > 0, template)

    return let(
        F.sort_array(F.array(find_literal_span(URL), find_literal_span(DATABASE))),
        split_around_spans,
    )


def render_connection_template(
    template: Column, url: Column, database: Column
) -> Column:
    """Render a :func:`connection_template` with new values. Returns null for a null template."""

    def render_literal(parameter: Column) -> Column:
        value = F.when(parameter == URL, url).otherwise(database)
        return F.concat(F.lit('"'), replace_literals(value, {'"': '""'}), F.lit('"'))

    first_literal = render_literal(template.upper)
    second_literal = render_literal(template.lower)
    return F.concat(
        template.head, first_literal, template.middle, second_literal, template.tail
    )


def _declaration_prefix_pattern(name: str) -> str:
    return rf"(?md:^)[ \t]*+expression[ \t]++{name}[ \t]*+=[ \t]*+"
