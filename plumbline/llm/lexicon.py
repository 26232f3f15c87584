"""Match lexicon words and phrases in obfuscated text.

Texts and terms are normalized the same way. The *plain* form is lowercased, maps homoglyphs to Latin letters,
drops invisible characters, and collapses each run of separators to one space. The *skeleton* also maps
leetspeak digits and symbols to letters and strips accents. Aho-Corasick runs over the skeleton, and word
boundaries are checked against the plain form.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np

from plumbline.llm import characters
from plumbline.llm.characters import (
    DIGIT,
    ConcatenatedTexts,
    to_code_points,
    from_code_points,
)
from plumbline.llm.tasks import BoundedCache, iter_text_chunks

STEM_WILDCARD = "*"
# Lowercase Cyrillic, Greek and phonetic letters that resemble a Latin letter in either lower or upper case.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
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
# Digits and symbols substituted for letters. Since 1 can mean i or l, both normalize to the same letter.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1!l",
    "o": "0",
    "s": "5$",
    "t": "7",
}
_LEET_SYMBOLS = "@!$"
_BOUNDARIES = f" \n{_LEET_SYMBOLS}"
_INVISIBLE_PATTERN = (
    r"[\p{Cf}\p{Block=Combining_Diacritical_Marks}\p{Variation_Selector}]"
)
_DROPPED = 0
_WORD_START = re.compile(r"(?<=[\s。，])\w")


def _build_replacement_table(replacements: dict[str, str]) -> np.ndarray:
    table = np.arange(characters.TABLE_SIZE, dtype=np.uint32)
    for letter, variants in replacements.items():
        table[to_code_points(variants)] = ord(letter)
    return table


def _build_plain_table() -> np.ndarray:
    table = np.where(
        characters.CHAR_KINDS <= DIGIT,
        _build_replacement_table(HOMOGLYPHS)[characters.LOWER_CASE_TABLE],
        ord(" "),
    )
    table[to_code_points(_LEET_SYMBOLS)] = to_code_points(_LEET_SYMBOLS)
    table[characters.find_matching_code_points(_INVISIBLE_PATTERN)] = _DROPPED
    return table


def _build_skeleton_table() -> np.ndarray:
    table = np.arange(characters.TABLE_SIZE, dtype=np.uint32)
    letters = characters.find_matching_code_points(r"\p{Ll}")
    table[letters] = [
        ord(unicodedata.normalize("NFD", letter)[0])
        for letter in from_code_points(letters)
    ]
    return _build_replacement_table(LEET_SUBSTITUTIONS)[
        _build_replacement_table(HOMOGLYPHS)[table]
    ]


_PLAIN = _build_plain_table()
_SKELETON = _build_skeleton_table()
_IS_WORD_CHAR = characters.CHAR_KINDS <= DIGIT
_DEOBFUSCATION_TABLE = {
    code: mapped
    for code, mapped in enumerate(_SKELETON.tolist())
    if code not in (mapped, ord("l"))
}


class NormalizedTexts:
    """The plain and skeleton forms of a batch of texts, as equal-length strings with one line per text."""

    def __init__(self, texts: Sequence[str]):
        plain, skeleton = [], []
        lengths, self.word_counts = np.zeros((2, len(texts)), np.int64)
        for text_indices, chunks in iter_text_chunks(texts, boundary=_WORD_START):
            concatenated = ConcatenatedTexts(
                [unicodedata.normalize("NFKC", chunk) for chunk in chunks]
            )
            codes = concatenated.through(_PLAIN)
            codes[concatenated.ends - 1] = ord("\n")
            codes = codes[codes != _DROPPED]
            is_space = codes == ord(" ")
            codes = codes[~(is_space & np.roll(is_space, 1))]
            # Omit the trailing newline, because the next chunks may continue the same text.
            plain.append(from_code_points(codes[:-1]))
            skeleton.append(from_code_points(_SKELETON.take(codes[:-1])))
            ends, (word_starts, _) = np.flatnonzero(
                codes == ord("\n")
            ), characters.runs(_IS_WORD_CHAR.take(codes))
            lengths[text_indices] += np.diff(ends, prepend=-1) - 1
            self.word_counts[text_indices] += np.diff(
                np.searchsorted(word_starts, ends), prepend=0
            )
        self.plain = "".join([*plain, "\n"])
        self.skeleton = "".join([*skeleton, "\n"])
        self.ends = np.cumsum(lengths + 1) - 1

    def vocabularies(self) -> list[set[str]]:
        """Return each text's distinct deobfuscated words, in skeleton form except that ``l`` is preserved."""
        deobfuscation_cache = BoundedCache(_deobfuscate)
        lines = self.plain.split("\n")[: len(self.ends)]
        return [
            set(map(deobfuscation_cache.__getitem__, line.split())) - {""}
            for line in lines
        ]


def _deobfuscate(word: str) -> str:
    return (
        word.strip("!").translate(_DEOBFUSCATION_TABLE)
        if any(map(str.isalpha, word))
        else ""
    )


class Matches(NamedTuple):
    """The text index and term index of each match, and the word count of each text."""

    texts: np.ndarray
    terms: np.ndarray
    word_counts: np.ndarray


class TermMatcher:
    """Match ``terms`` as whole words or phrases, or as word prefixes when they end in ``*``.

    ``exceptions`` use the same syntax. Matches that fall within an exception or contain no alphabetic
    character are discarded. Accents in the text are ignored, except where the term itself has them.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()):
        self._term_count = len(terms)
        self._automaton = ahocorasick.Automaton()
        entries = [*terms, *exceptions]
        normalized = NormalizedTexts(entries)
        forms = zip(
            entries,
            *(
                map(str.strip, form.split("\n"))
                for form in (normalized.plain, normalized.skeleton)
            ),
        )
        for index, (entry, plain, skeleton) in enumerate(forms):
            accents = [
                (offset, letter)
                for offset, letter in enumerate(plain)
                if not letter.isascii()
            ]
            payload = (index, len(plain), entry.endswith(STEM_WILDCARD), accents)
            self._automaton.add_word(
                skeleton, [*self._automaton.get(skeleton, []), payload]
            )
        self._automaton.make_automaton()

    def find(self, texts: Sequence[str]) -> Matches:
        """Find all matches in the texts in a single pass."""
        normalized = NormalizedTexts(texts)
        starts, ends, entry_indices = (
            np.array(list(self._spans(normalized)), np.int64).reshape(-1, 3).T
        )
        is_term = entry_indices < self._term_count
        order = np.argsort(starts[~is_term])
        max_exception_ends = np.maximum.accumulate(
            np.concatenate([[0], ends[~is_term][order]])
        )
        is_valid = is_term & (
            ends
            > max_exception_ends[
                np.searchsorted(starts[~is_term][order], starts, "right")
            ]
        )
        return Matches(
            np.searchsorted(normalized.ends, starts[is_valid]),
            entry_indices[is_valid],
            normalized.word_counts,
        )

    def _spans(self, normalized: NormalizedTexts) -> Iterable[tuple[int, int, int]]:
        plain = normalized.plain
        for last_pos, payloads in (
            self._automaton.iter(normalized.skeleton) if len(self._automaton) else ()
        ):
            for index, length, is_stem, accents in payloads:
                start, end = last_pos + 1 - length, last_pos + 1
                if (
                    plain[start - 1] in _BOUNDARIES
                    and (is_stem or plain[end] in _BOUNDARIES)
                    and all(
                        plain[start + offset] == letter for offset, letter in accents
                    )
                    and any(map(str.isalpha, plain[start:end]))
                ):
                    yield start, end, index
