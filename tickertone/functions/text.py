"""Text tokenization expressions.

A token is a run of Unicode letters and digits, joined across single hyphens. A word is a lowercased
letter-only token: ``$AAA`` yields ``aaa``, while ``Q4`` and ``well-known`` are dropped entirely.
"""

import re
from collections.abc import Iterable

# Group 1 captures letter-only tokens; the second alternative consumes all others. Possessive
# quantifiers keep matching linear and avoid a stack overflow on long tokens.
_TOKEN = r"r'(\p{L}++)(?!-?[\p{L}\p{N}])|[\p{L}\p{N}]++(?:-[\p{L}\p{N}]++)*+'"
_POSSIBLE_WORD = re.compile(r"[a-z\x80-\U0010ffff]+")


def letter_tokens(text: str) -> str:
    """Extract letter-only tokens, preserving order and case."""
    return f"array_remove(regexp_extract_all({text}, {_TOKEN}, 1), '')"


def words(text: str) -> str:
    """Extract lowercase words, preserving order and duplicates; null for null input."""
    return f"transform({letter_tokens(text)}, token -> lower(token))"


def word_bigrams(word_list: str) -> str:
    """Return the bigrams of a word array, with each pair joined by a space."""
    first_words = f"slice({word_list}, 1, greatest(size({word_list}) - 1, 0))"
    return (
        f"transform({first_words}, (word, i) -> concat(word, ' ', {word_list}[i + 1]))"
    )


def is_in_word_list(word: str, word_list: Iterable[str]) -> str:
    """Check whether ``word`` is in ``word_list`` using a hash lookup.

    Entries that cannot match a word are skipped, which also keeps quotes out of the expression.
    """
    literals = ", ".join(
        f"'{entry}'" for entry in word_list if _POSSIBLE_WORD.fullmatch(entry or "")
    )
    return f"({word} IN ({literals}))" if literals else "false"
