"""Weighted lexicon matching, with text normalization to detect obfuscated terms."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import ahocorasick

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits and symbols.
HOMOGLYPHS = {
    "a": "аАαΑ4@",
    "b": "вВΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "h": "нНһΗ",
    "i": "іІιΙı1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5$",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Digits and symbols with no adjacent letter are treated as a number, not as leetspeak.
_NUMBER = re.compile(r"[0-9@$](?<![\w@$].)[0-9@$]*+(?!\w)")
_INNER_EXCLAMATION = re.compile(r"!(?<=\w.)(?=[a-z0-9])")


class _LazyFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        folded_chars = []
        for char in unicodedata.normalize("NFKD", chr(code)):
            if char in _HOMOGLYPH_TO_LATIN or char.isalnum():
                folded_chars.append(_HOMOGLYPH_TO_LATIN.get(char) or char.casefold())
            elif unicodedata.category(char) not in ("Mn", "Mc", "Cf"):
                folded_chars.append(" ")
        self[code] = "".join(folded_chars)
        return self[code]


_FOLDING_TABLE = _LazyFoldingTable()


def fold(text: str) -> str:
    """Normalize to lowercase, single-spaced words, stripping accents and invisible characters and replacing homoglyphs."""
    return " ".join(
        _NUMBER.sub(" ", _INNER_EXCLAMATION.sub("i", text))
        .translate(_FOLDING_TABLE)
        .split()
    )


class TermMatcher:
    """An Aho-Corasick automaton that matches any number of terms and exception phrases in a single pass.

    Terms match whole words. A leading or trailing ``*`` wildcard removes the word boundary on that side.
    """

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = ()):
        self.automaton = ahocorasick.Automaton()
        for term, weight in [
            *sorted(weights.items(), key=lambda item: item[1]),
            *[(phrase, None) for phrase in exceptions],
        ]:
            if fold(term):
                pattern = " " * (term[0] != "*") + fold(term) + " " * (term[-1] != "*")
                self.automaton.add_word(pattern, (len(pattern), weight, term))
        self.automaton.make_automaton()

    def hits(self, folded_text: str) -> list[tuple[float, str]]:
        """Return (weight, term) for matches not covered by exception phrases, keeping the highest weight per start offset."""
        matches, exempt_positions = [], set()
        for end, (length, weight, term) in (
            self.automaton.iter(f" {folded_text} ") if len(self.automaton) else ()
        ):
            if weight is None:
                exempt_positions.update(range(end - length + 1, end))
            else:
                matches.append((weight, term, end - length + 1, end))
        valid_matches = (
            match
            for match in sorted(matches)
            if not exempt_positions.issuperset(range(match[2], match[3]))
        )
        return list(
            {start: (weight, term) for weight, term, start, _ in valid_matches}.values()
        )
