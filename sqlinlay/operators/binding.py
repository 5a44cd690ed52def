"""Convert a query's ``{{name}}`` placeholders into Spark named parameters."""

import re
from collections.abc import Callable, Collection, Mapping
from typing import Any

from sqlinlay.functions.sql_text import COMMENT, PLACEHOLDER

# In Spark SQL, single and double quotes both delimit strings, and backslash is the escape character.
_LITERAL = r"""(?:(?:'(?:[^'\\]|\\.)*+')++|(?:"(?:[^"\\]|\\.)*+")++)"""
_QUOTED_NAME = "(?:`[^`]*+`)++"
_UNIT = r"(?:year|month|week|day|hour|minute|(?:milli|micro)?second)s?\b"
_AMOUNT = rf"\s*+[+-]?\s*+(?:{_LITERAL}|{PLACEHOLDER}|[\d.]++)"
_BINDABLE = re.compile(
    rf"{COMMENT}"
    rf"|(?P<interval>interval(?:(?:{_AMOUNT}\s*+{_UNIT})++|{_AMOUNT}))"
    rf"|(?P<like>i?like\s*+)(?P<pattern>{_LITERAL}|{PLACEHOLDER})"
    rf"(?=\s*+escape\s*+['\"]\\?(?P<escape>.)|)"
    rf"|(?:(?P<type>date|timestamp(?:_ntz)?)\s*+)?(?P<literal>{_LITERAL})"
    rf"|(?P<word>(?:[\w.]|{PLACEHOLDER}|{_QUOTED_NAME})++)",
    re.DOTALL | re.IGNORECASE,
)


class MissingValueError(KeyError):
    """Raised when no value is provided for a query placeholder."""


def bind(
    sql: str, values: Mapping[str, Any], identifiers: Collection[str] = ()
) -> tuple[str, dict[str, Any]]:
    """Replace placeholders with parameter markers and return the query and its arguments.

    A placeholder is bound as a value, whether it is unquoted, quoted or part of a longer literal.
    In a pattern directly after LIKE, ``%`` and ``_`` in the value are escaped to match literally.
    Placeholders listed in ``identifiers`` are bound as all or part of a table or column name.
    """
    binder = _Binder(values, identifiers)
    return _BINDABLE.sub(binder.bound, sql), binder.args


class _Binder:
    def __init__(self, values: Mapping[str, Any], identifiers: Collection[str]):
        self._values = values
        self._identifiers = set(identifiers)
        self.args: dict[str, Any] = {}

    def bound(self, match: re.Match) -> str:
        names = set(map(_name, re.findall(PLACEHOLDER, match[0])))
        if not (names and match.lastgroup):
            return match[0]
        if missing := names - self._values.keys():
            raise MissingValueError(min(missing))
        if match["interval"]:
            return re.sub(f"{_LITERAL}|{PLACEHOLDER}", self._amount, match[0])
        if match["literal"]:
            return (
                f" CAST({self._text(match['literal'])} AS {match['type'] or 'string'})"
            )
        prefix = match["like"] or ""
        token = match["pattern"] or match["word"]
        is_quoted = token[0] in "'\""
        if names & self._identifiers and not is_quoted:
            return prefix + self._identifier(token)
        if match["like"]:
            escape = match["escape"] or "\\"
            escape_table = str.maketrans(
                {char: escape + char for char in f"%_{escape}"}
            )
            literal = token if is_quoted else f"'{token}'"
            return prefix + self._text(
                literal, lambda value: str(value).translate(escape_table)
            )
        if "`" in token:
            raise ValueError(
                f"{token} is a name, but none of its placeholders is an identifier"
            )
        return re.sub(PLACEHOLDER, lambda slot: self._marker(self._value(slot)), token)

    def _value(self, slot: re.Match) -> Any:
        return self._values[_name(slot[0])]

    def _marker(self, value: Any) -> str:
        parameter = f"p{len(self.args)}"
        self.args[parameter] = value
        return f" :{parameter} "

    def _text(
        self, literal: str, transform: Callable[[Any], Any] = lambda value: value
    ) -> str:
        def bind_placeholder(slot: re.Match) -> str:
            quote = literal[0]
            marker = self._marker(transform(self._value(slot)))
            return f"{quote}, string({marker}), {quote}"

        return f" concat({re.sub(PLACEHOLDER, bind_placeholder, literal)})"

    def _identifier(self, token: str) -> str:
        def render_part(part: re.Match) -> str:
            if not part[0].startswith("`"):
                return str(self._value(part))
            return re.sub(
                PLACEHOLDER, lambda x: str(self._value(x)).replace("`", "``"), part[0]
            )

        name = re.sub(f"{PLACEHOLDER}|{_QUOTED_NAME}", render_part, token)
        return f" IDENTIFIER({self._marker(name)})"

    def _amount(self, amount: re.Match) -> str:
        """Validate values and inline them in quotes, since intervals do not accept parameters."""

        def render_value(slot: re.Match) -> str:
            if not re.fullmatch(r"[\w .:+-]*", value := str(self._value(slot))):
                raise ValueError(f"{value!r} cannot be part of an interval")
            return value

        return re.sub(
            PLACEHOLDER,
            render_value,
            f" '{amount[0]}'" if amount[0][0] == "{" else amount[0],
        )


def _name(slot: str) -> str:
    return slot[2:-2].strip()
