"""File names and join keys used to match a model file to its query file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlinlay.functions import paths
from sqlinlay.functions.text import (
    SPACE,
    WORD_CHARS,
    ColumnOrName,
    at_word_start,
    built_once,
    find_all,
    replace_literals,
)

# Keywords that precede an object name in model text, mapped to the whitespace each requires.
NAME_MARKERS = {"table": f"{SPACE}+", "query": f"{SPACE}+", "name:": f"{SPACE}*"}
MARKED_NAME_PATTERN = r"""['"]?([^'">\r\n]+)"""


@built_once
def query_file_name(path: ColumnOrName) -> Column:
    """Return the export file name for a model's SQL, e.g. ``lane_mix.sql`` for ``Lane Mix.tmdl``."""
    slug = _slugify(F.lower(paths.stem(path)), keep=WORD_CHARS)
    return F.concat(slug, F.lit(paths.QUERY_SUFFIX))


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name to a lowercase ASCII slug, dropping any numeric suffix such as ``_2``."""
    return _slugify(
        F.regexp_replace(F.lower(name), rf"_\p{{Nd}}++{SPACE}*+\z", ""), keep="a-z0-9"
    )


@built_once
def query_key(query_file: ColumnOrName) -> Column:
    """Return the join key that matches a query file to a model file's alias."""
    return name_key(paths.stem(query_file))


@built_once
def aliases(path: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the distinct, non-empty keys for a model file's stem and every name it declares."""
    # Matching a literal in lowercased text is several times faster than a case-insensitive search.
    # U+0130 is the only letter whose lowercase form ends in a non-letter, so replace it first.
    lowercase_text = F.lower(replace_literals(text, {"\u0130": "i\u0131"}))
    declared_names = (
        find_all(
            lowercase_text, at_word_start(marker) + spacing + MARKED_NAME_PATTERN, 1
        )
        for marker, spacing in NAME_MARKERS.items()
    )
    names = F.array_distinct(F.concat(F.array(paths.stem(path)), *declared_names))
    return F.array_remove(F.array_distinct(F.transform(names, name_key)), "")


def _slugify(name: Column, keep: str) -> Column:
    return F.btrim(F.regexp_replace(name, f"[^{keep}]++", "_"), F.lit("_"))
