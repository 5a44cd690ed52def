"""Regex character classes and column helpers shared by the other expression modules."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode whitespace, plus the four separator control characters U+001C to U+001F.
SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"
WORD_CHARS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARS}]"

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def at_word_start(pattern: str) -> str:
    """Return a regex matching a fixed-length pattern that is not preceded by a word character.

    Placing the lookbehind after the match is much faster. Java's lookbehind only steps by whole
    code points if it contains a supplementary character, hence the letter U+10000.
    """
    return f"{pattern}(?<![{WORD_CHARS}\U00010000]{pattern})"


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression over column names; building one can take hundreds of JVM calls."""
    cached = lru_cache(maxsize=32)(
        lambda _context, *args, **kwargs: build(*args, **kwargs)
    )

    @wraps(build)
    def wrapper(*args: ColumnOrName, **kwargs: ColumnOrName) -> Column:
        if all(isinstance(arg, str | int) for arg in (*args, *kwargs.values())):
            return cached(SparkContext.getOrCreate(), *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), body)[0]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(to_column(value).alias(name) for name, value in fields.items()))


def count_where(array: Column, condition: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy the condition."""
    return F.size(F.filter(array, condition)).cast("long")


def value_counts(array: ColumnOrName) -> Column:
    """Return one ``(value, n)`` struct per distinct array element."""

    def build_counts(items: Column) -> Column:
        def count_equal(value: Column) -> Column:
            return (F.size(items) - F.size(F.array_remove(items, value))).cast("long")

        return F.transform(
            F.array_distinct(items), lambda v: make_struct(value=v, n=count_equal(v))
        )

    return let(array, build_counts)


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract the given group from every match of a Java regex, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, f"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~F.coalesce(to_column(text).rlike(NON_SPACE), F.lit(False))


def stripped_lines(text: ColumnOrName) -> Column:
    """Return the non-blank lines with leading and trailing whitespace removed."""
    return find_all(text, rf"{NON_SPACE}(?:[^\r\n]*{NON_SPACE})?")


def normalize_newlines(text: ColumnOrName) -> Column:
    """Convert every CRLF and lone CR to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def replace_literals(text: ColumnOrName, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return to_column(text)


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use in equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def decode_utf8_strict(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if any byte is invalid."""
    return F.try_validate_utf8(to_column(content).cast("string"))


def decode_utf8_lenient(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes.

    Spark replaces invalid bytes with U+FFFD, so any U+FFFD already in the input is escaped
    while those replacements are removed.
    """
    escaped = replace_literals(
        to_column(content).cast("string"), {"%": "%p", _REPLACEMENT_CHARACTER: "%r"}
    )
    repaired = replace_literals(
        F.make_valid_utf8(escaped),
        {_REPLACEMENT_CHARACTER: "", "%r": _REPLACEMENT_CHARACTER, "%p": "%"},
    )
    return F.coalesce(decode_utf8_strict(content), repaired)
