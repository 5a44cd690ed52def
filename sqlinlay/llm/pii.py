"""Detection and redaction of personally identifiable information (PII).

Regex patterns with validation detect fixed-format PII. A skip-chain conditional random field (CRF)
uses those spans as features and adds names, secrets and other identifiers, including later mentions
that have no local context cues. Once the CRF is trained, detection is one pass with no shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.llm import batches
from sqlinlay.llm.corpus import sample_texts, limit_total_chars
from sqlinlay.llm.pii_examples import AnnotatedExample, generate_synthetic_examples
from sqlinlay.llm.skip_chain import Tagger, fit_tagger

# (*SKIP) skips a run that cannot start a match, which keeps matching linear on long runs.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def train_tagger(
    docs: DataFrame,
    annotated: Sequence[AnnotatedExample] = (),
    *,
    n_synthetic: int = 6_000,
    max_docs: int = 500,
    max_chars: int = 4_000_000,
) -> Tagger:
    """Train a tagger on ``annotated`` examples and synthetic entities inserted into corpus text.

    The background text is sampled from at most ``max_docs`` ``(doc_id, text)`` rows, up to
    ``max_chars`` characters in total. If the sample is empty (for example, an empty table or null
    ids), random words are used instead.
    """
    sample = sample_texts(docs, docs.select("doc_id", F.lit(0)), max_docs)
    background_texts = (
        limit_total_chars(sample, max_chars).toArrow().sort_by("doc_id")["text"]
    )
    examples = [
        *generate_synthetic_examples(background_texts.to_pylist(), n_synthetic),
        *annotated,
    ]
    texts = [example.text for example in examples]
    pattern_spans = find_pattern_spans(pa.array(texts, pa.string()))
    return fit_tagger(texts, pattern_spans, [example.entities for example in examples])


def detect_pii(tagger: Tagger, text: Column | str = "text") -> Column:
    """Return all PII spans in a text as ``(kind, start, end)``, in code points, end exclusive.

    The kinds in :data:`PII_PATTERNS` come first, in that order, and may overlap each other. The
    CRF's kinds follow, sorted by name, and never overlap a pattern span. Within a kind, spans are
    ordered by start.

    Null and empty texts have no spans. The result depends only on the text, so duplicate rows get
    the same spans. Each text is processed as one graph, using about 35 times its size in memory.
    """
    return batches.map_texts(
        lambda texts: pa.array(
            _find_pii_spans(tagger, texts), pa.list_(_SPAN_ARROW_TYPE)
        ),
        _SPANS_TYPE,
        text,
    )


def redact_pii(tagger: Tagger, text: Column | str = "text") -> Column:
    """Replace the spans found by :func:`detect_pii` with ``[KIND]``. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), _find_pii_spans(tagger, texts)),
            pa.string(),
        )

    return F.when(F.isnotnull(text), batches.map_texts(redact_batch, "string", text))


def find_pattern_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """Return each text's leftmost non-overlapping matches per kind, dropping invalid ones."""
    patterns = {kind: regex.compile(pattern) for kind, pattern in PII_PATTERNS.items()}
    spans = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text = texts[row].as_py()
        for kind, pattern in patterns.items():
            matches = pattern.finditer(text) if kind != "email" or "@" in text else ()
            spans[row] += [
                (kind, *match.span())
                for match in matches
                if _is_valid_match(kind, match[0])
            ]
    return spans


def _find_pii_spans(
    tagger: Tagger, texts: pa.Array
) -> list[list[tuple[str, int, int]]]:
    pattern_spans = find_pattern_spans(texts)
    return [
        matched + sorted(tagged)
        for matched, tagged in zip(pattern_spans, tagger.tag(texts, pattern_spans))
    ]


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in match.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(char) for char in match if char.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
