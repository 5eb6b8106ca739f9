"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on de-obfuscated text."""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tickertone.llm.batches import iter_text_chunks
from tickertone.llm.letters import letter_table, normalise_words

# Cyrillic, Greek and phonetic letters that resemble Latin letters in lowercase or uppercase.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak digits and symbols. Any character mapped to I may also represent L.
SUBSTITUTIONS = str.maketrans("01345789@$!", "OIEASTBGASI")
# Soft hyphens, zero-width characters, and combining accents left by Unicode decomposition.
_INVISIBLE = re.compile(r"[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
_LEET_CHARS = re.compile("[0-9@$!]+")
_WORD_END = re.compile("[A-Z]* ")


class TextNormaliser:
    """Normalises text to de-obfuscated lowercase words delimited by single spaces."""

    def __init__(self):
        self._table = letter_table()
        for letter, homoglyphs in HOMOGLYPHS.items():
            self._table[list(map(ord, homoglyphs))] = ord(letter)

    def __call__(self, text: str) -> str:
        return self.marked(text).lower()

    def marked(self, text: str) -> str:
        """Return the normalised text, with letters decoded from leetspeak in uppercase."""
        if not text.isascii():
            text = _INVISIBLE.sub("", unicodedata.normalize("NFKD", text).lower())
        code_points = normalise_words(
            _LEET_CHARS.sub(_decode_leetspeak, text.lower()), self._table
        )
        return code_points.tobytes().decode("utf-32-le")


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter, except ! and $$$ at a word boundary."""
    text, chars = run.string, run.group()
    after_letter = run.start() > 0 and text[run.start() - 1].isalpha()
    before_letter = text[run.end() : run.end() + 1].isalpha()
    if after_letter and before_letter:
        return (
            chars.translate(SUBSTITUTIONS) if len(chars) < 3 or chars.isdigit() else " "
        )
    if not after_letter and not before_letter:
        return " "
    return re.sub("!|[@$]{3,}", " ", chars).translate(SUBSTITUTIONS)


class Matcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton.

    The automaton treats i and l as equal and ignores word boundaries, so both are checked per match.
    A leetspeak I matches either letter, and leetspeak letters at a word boundary may be skipped.
    """

    def __init__(self, terms: Mapping[str, float], exceptions: Sequence[str] = ()):
        self.fold = TextNormaliser().marked
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *terms.items(),
            *((phrase, None) for phrase in exceptions),
        ]:
            if pattern := self.fold(term).lower().strip():
                key = pattern.replace("l", "i")
                entries = [*self._automaton.get(key, ()), (pattern, weight, term)]
                self._automaton.add_word(key, entries)
        self._automaton.make_automaton()

    def hits(self, normalised: str) -> list[tuple[int, float, str]]:
        """Return (preceding space index, weight, term) for matches not covered by an exception."""
        if not len(self._automaton):
            return []
        matches = []
        exception_mask = bytearray(len(normalised))
        for last_index, entries in self._automaton.iter(
            normalised.lower().replace("l", "i")
        ):
            start = last_index + 1 - len(entries[0][0])
            end = last_index + 1
            pos = start - 1
            while normalised[pos] in string.ascii_uppercase:
                pos -= 1
            if normalised[pos] != " ":
                continue
            for pattern, weight, term in entries:
                has_valid_end = term.endswith("*") or _WORD_END.match(normalised, end)
                if not has_valid_end or not all(
                    map(_matches_letter, normalised[start:end], pattern)
                ):
                    continue
                if weight is None:
                    exception_mask[start:end] = b"\1" * len(pattern)
                else:
                    matches.append((slice(start, end), (pos, weight, term)))
        return [hit for span, hit in matches if 0 in exception_mask[span]]


def _matches_letter(sign: str, letter: str) -> bool:
    return sign == "I" or sign.lower() == letter


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted terms, exception phrases in which they are harmless, and score calibration.

    A term is a word, a phrase, or a word prefix followed by ``*``. A text's density is its total
    match weight divided by (word count + ``padding``). The score is 0.5 when the density equals
    ``midpoint``, and its odds scale with the density raised to the power ``steepness``.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    midpoint: float = 0.004
    steepness: float = 3.0
    padding: int = 50

    def score(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1), ``density`` and the distinct matched ``terms``.

        If several terms start at the same word, only the highest-weighted one counts. Texts with no
        match, including null and empty texts, score 0. Long texts are never truncated.
        """
        fields = {
            "score": pa.float64(),
            "density": pa.float64(),
            "terms": pa.list_(pa.string()),
        }

        @arrow_udf("score double, density double, terms array<string>")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = Matcher(self.terms, self.exceptions)
            for texts in iter_text_chunks(batches):
                results = [self._verdict(matcher, text) for text in texts.to_pylist()]
                yield pa.array(results, pa.struct(fields))

        return toxicity(make_valid_utf8(text))

    def _verdict(self, matcher: Matcher, text: str) -> tuple[float, float, list[str]]:
        normalised = matcher.fold(text)
        best_matches = {
            pos: (weight, term)
            for pos, weight, term in sorted(matcher.hits(normalised))
        }
        total_weight = sum(weight for weight, _ in best_matches.values())
        if total_weight <= 0:
            return 0.0, 0.0, []
        density = total_weight / (normalised.count(" ") - 1 + self.padding)
        score = (
            1 + math.tanh(self.steepness * math.log(density / self.midpoint) / 2)
        ) / 2
        return score, density, sorted({term for _, term in best_matches.values()})
