"""Synthetic PII training examples, built by inserting generated entities into unlabelled text.

Each entity appears once with a context cue and may be mentioned again without one, which provides
the training signal for the skip edges. Hard negatives are inserted the same way, but with no cue.
"""

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from sqlinlay.llm.skip_chain import STEM_CHARS

# English context templates for each entity kind, followed by those for its hard negatives.
CONTEXT_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Mx. {}",
            "Dr. {}",
            "Prof. {}",
            "Mr {}",
            "Dr {}",
        ),
        *(
            "Dear {},",
            "Hi {},",
            "Regards, {}",
            "Sincerely,\n{}",
            "my name is {}",
            "I am {}",
        ),
        *(
            "Name: {}",
            "Author: {}",
            "contact {}",
            "written by {}",
            "signed by {}",
            "patient {}",
        ),
        *("{} said", "{} says", "{} wrote"),
    ),
    "identifier": (
        *(
            "account number {}",
            "passport number {}",
            "phone number {}",
            "my number is {}",
        ),
        *("SSN {}", "SSN: {}", "IBAN {}", "Phone: {}", "Tel. {}", "Fax: {}", "call {}"),
    ),
    "secret": (
        *('token = "{}"', "token: {}", 'api_key = "{}"', "api_key={}", 'secret = "{}"'),
        *("secret: {}", "password: {}", "password={}", "password is {}", "Bearer {}"),
    ),
}
HARD_NEGATIVE_TEMPLATES = {
    "name": (
        "{}",
        "in {}",
        "near {}",
        "the {} river",
        "by {}",
        "is {}",
        "Title: {}",
        "\n{}",
    ),
    "identifier": (
        "{}",
        "page {}",
        "version {}",
        "about {} units",
        "is {}",
        "Total: {}",
        "({})",
    ),
    "secret": (
        "{}",
        "commit {}",
        "checksum: {}",
        'colour = "{}"',
        "mode={}",
        "note: {}",
    ),
}

# Contexts in which even a lowercase word is a name.
UNAMBIGUOUS_CONTEXT_TEMPLATES = (
    "my name is {}",
    "Name: {}",
    "Mr. {}",
    "Mrs. {}",
    "Ms. {}",
    "Dr. {}",
)

# English names that are also common words.
COMMON_WORD_NAMES = (
    "baker bell bill black brown cook day frank grace grant green hall hill hope king long mark "
    "may page price rose stone west white will wood young"
).split()

_EXCERPT_CHARS = 300
_CONTEXT_PATTERN = re.compile(
    "|".join(
        r"(?<!\w)" + re.escape(max(template.split("{}"), key=len).lstrip())
        for templates in CONTEXT_TEMPLATES.values()
        for template in templates
    ),
    re.IGNORECASE,
)


class AnnotatedExample(NamedTuple):
    """A text and all its entities, as ``(label, start, end)`` in code points."""

    text: str
    entities: Sequence[tuple[str, int, int]]


def generate_synthetic_examples(
    background_texts: Sequence[str], n_examples: int, seed: int = 0
) -> list[AnnotatedExample]:
    rng = random.Random(seed)
    return [
        _build_example(rng, _sample_excerpt(rng, background_texts))
        for _ in range(n_examples)
    ]


def _sample_excerpt(luck: random.Random, background_texts: Sequence[str]) -> list[str]:
    """Sample consecutive words from the corpus, padding with random words if needed.

    Excerpts containing a context cue are discarded, as they may hold a real, unlabelled entity.
    """
    text = luck.choice(background_texts or [""])
    start = luck.randrange(max(1, len(text) - _EXCERPT_CHARS))
    excerpt = text[start : start + _EXCERPT_CHARS]
    words = [] if _CONTEXT_PATTERN.search(excerpt) else excerpt.split(" ")[1:-1]
    words = [word for word in words if not re.search("@|(?:[0-9].*){3}", word)]
    return words + [
        _random_word(luck) + luck.choice(("", "", "", ",", "."))
        for _ in range(30 - len(words))
    ]


def _build_example(luck: random.Random, words: list[str]) -> AnnotatedExample:
    # Add a negative: an ordinary word that also starts a sentence gets CRF variables like a name.
    word = luck.choice(COMMON_WORD_NAMES) if luck.random() < 0.2 else _random_word(luck)
    mentions = [(luck.choice(("{}", "{}", "{}", "is {}")), word, None)]
    if word not in COMMON_WORD_NAMES:
        mentions.append(("so. {}", word.title(), None))
    for _ in range(luck.randint(1, 3)):
        kind = luck.choice(("name", "name", "identifier", "secret"))
        value, *variants = _ENTITY_GENERATORS[kind](luck)
        label = kind if luck.random() < 0.5 else None
        templates = (CONTEXT_TEMPLATES if label else HARD_NEGATIVE_TEMPLATES)[kind]
        if label == "identifier" and luck.random() < 0.4:
            # A phone number that the regex patterns match needs no context cue.
            local_number = f"{_random_digits(luck, 3)}-{_random_digits(luck, 4)}"
            value = f"+1 ({_random_digits(luck, 3)}) {local_number}"
            variants = [local_number]
            templates = ("{}",)
        if kind == "name" and luck.random() < 0.15:
            value = f"{_random_word(luck)} {_random_word(luck)}"
            variants = []
            ambiguous_templates = [
                x
                for x in CONTEXT_TEMPLATES[kind]
                if x not in UNAMBIGUOUS_CONTEXT_TEMPLATES
            ]
            templates = UNAMBIGUOUS_CONTEXT_TEMPLATES if label else ambiguous_templates
        mentions.append((luck.choice(templates), value, label))
        for _ in range(luck.choice((0, 0, 1, 1, 2, 5))):
            template = luck.choice(
                ("{}", "{}", "{}", "{}'s", "so. {}", "so, {}", "\n{}")
            )
            mentions.append((template, luck.choice(variants or [value]), label))
    parts = [("{}", word, None) for word in words]
    positions = luck.sample(range(len(words) + 1), len(mentions))
    for position, (template, value, label) in sorted(
        zip(positions, mentions), reverse=True
    ):
        parts.insert(
            position, (template + luck.choice(("", "", "", ".", ",")), value, label)
        )
    text, entities = "", []
    for template, value, label in parts:
        prefix, suffix = template.split("{}")
        if label:
            entities.append((label, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} "
    return AnnotatedExample(text[:-1], entities)


def _name(luck: random.Random) -> list[str]:
    """Return a random name, followed by the variants used for its other mentions."""
    words = [
        _random_name_word(luck).title() for _ in range(luck.choice((1, 1, 2, 2, 3)))
    ]
    full_name, last_name = " ".join(words), words[-1]
    lowercase_variant = (
        last_name if last_name.lower() in COMMON_WORD_NAMES else last_name.lower()
    )
    misspelled = (
        last_name[:-1] + luck.choice("aceh") + last_name[-1]
        if len(last_name) > STEM_CHARS
        else last_name
    )
    return [
        full_name,
        full_name,
        words[0],
        last_name,
        last_name.upper(),
        lowercase_variant,
        misspelled,
    ]


def _random_name_word(luck: random.Random) -> str:
    word = _random_word(luck)
    return luck.choices(
        [word, word[:2], luck.choice(COMMON_WORD_NAMES)], weights=(8, 1, 1)
    )[0]


def _identifier(luck: random.Random) -> list[str]:
    group_sizes = luck.choice(
        ((3, 2, 4), (3, 4), (3, 3, 4), (4, 4, 4), (4,), (8,), (10,), (16,))
    )
    return [luck.choice("- ").join(_random_digits(luck, size) for size in group_sizes)]


def _random_secret(luck: random.Random) -> list[str]:
    alphabets = (
        "0123456789abcdef",
        string.ascii_lowercase,
        string.ascii_letters + string.digits,
    )
    token = "".join(
        luck.choices(luck.choice(alphabets), k=luck.choice((12, 20, 32, 40)))
    )
    return luck.choices(
        (token, _random_word(luck) + _random_digits(luck, 2), _random_word(luck)),
        (2, 1, 2),
    )


def _random_word(luck: random.Random) -> str:
    return "".join(luck.choices(string.ascii_lowercase, k=luck.randint(3, 10)))


def _random_digits(luck: random.Random, size: int) -> str:
    return "".join(luck.choices(string.digits, k=size))


_ENTITY_GENERATORS = {
    "name": _name,
    "identifier": _identifier,
    "secret": _random_secret,
}
