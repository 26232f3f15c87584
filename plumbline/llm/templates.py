"""Convert texts to templates: lowercased words with typed placeholders for numbers, names and units.

Punctuation is ignored, and scripts without word separators are tokenized per character. A multi-word number
or name is a single token. The masking level (``reading``) selects which token kinds become placeholders
(*slots*): ``NAME`` masks all three, ``UNIT`` masks numbers and units, and ``WORD`` masks none.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import regex

from plumbline.llm import characters
from plumbline.llm.characters import (
    DIGIT,
    LOWER,
    SYMBOL,
    UPPER,
    ConcatenatedTexts,
    mix64,
    runs,
    hash_spans,
)
from plumbline.llm.tasks import iter_text_chunks

# English number words, unit words and stopwords that are never names, followed by the Han numerals.
SMALL_NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen"""
TENS = "twenty thirty forty fifty sixty seventy eighty ninety"
MULTIPLIERS = "dozen hundred thousand million billion"
UNIT_WORDS = """mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers
    kilometres inch inches foot feet ft yard yards mile miles mph mg g kg gram grams kilogram kilograms
    ton tons ounce ounces oz pound pounds lb lbs ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees watts volts joules newtons"""
NAME_STOPWORDS = """the an this that these those it he she they we you his her their there if in on at of for
    after before then and but each every how what which who when where why is are was does do find"""
HAN_NUMERALS = "〇零一二两三四五六七八九十百千万亿"

WORD, NUMBER, UNIT, NAME = range(4)
# A name's hash takes these bits from its first word's hash and the remaining bits from its last word's.
FIRST_WORD_MASK = 0xFFFFFFFF

_UNSPACED = SYMBOL + 1
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# Split very large texts after whitespace or punctuation, but never inside a name.
_TOKEN_BOUNDARY = regex.compile(r"(?<=[\s。，、])(?!\p{Lu}\p{Ll})|(?<=[.,]\s)")


def _build_shape_table() -> np.ndarray:
    shapes = characters.CHAR_KINDS.copy()
    unspaced = characters.find_matching_code_points(_UNSPACED_SCRIPTS)
    shapes[unspaced[shapes[unspaced] == LOWER]] = _UNSPACED
    shapes[characters.to_code_points(HAN_NUMERALS)] = DIGIT
    return shapes


def _hash_words(words: str) -> np.ndarray:
    joined = ConcatenatedTexts([words])
    return hash_spans(
        joined.codes, *runs(joined.through(characters.CHAR_KINDS) == LOWER)
    )


_SHAPES = _build_shape_table()
_NUMBER_HASHES = _hash_words(f"{SMALL_NUMBERS} {TENS} {MULTIPLIERS}")
_TENS_HASHES, _MULTIPLIER_HASHES = map(_hash_words, (TENS, MULTIPLIERS))
_UNIT_HASHES, _NEVER_NAME_HASHES = map(_hash_words, (UNIT_WORDS, NAME_STOPWORDS))


class Tokens(NamedTuple):
    """Parallel arrays of each token's text index, hash, kind and whether it continues a name."""

    owners: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    continues_name: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        """Tokenize complete texts, merging each multi-word number into a single token."""
        chunk_tokens = (
            _tokenize_words(*chunk)
            for chunk in iter_text_chunks(texts, boundary=_TOKEN_BOUNDARY)
        )
        words = cls(*map(np.concatenate, zip(*chunk_tokens)))
        token_starts = np.delete(
            np.arange(len(words.values)), _is_number_continuation(words)
        )
        merged = cls(*(column[token_starts] for column in words))
        return merged._replace(values=np.add.reduceat(words.values, token_starts))


class Templates:
    """Tokenized texts at one masking level: each token's text index and hash, plus its kind if it is a slot."""

    def __init__(self, tokens: Tokens, reading: int):
        self.reading = reading
        self.owners = tokens.owners
        self.values = tokens.values
        kinds = tokens.kinds
        if reading == NAME:
            is_start = ~tokens.continues_name
            first = self.values[is_start]
            last = self.values[np.roll(is_start, -1)]
            self.values = first & FIRST_WORD_MASK | last & ~np.uint64(FIRST_WORD_MASK)
            self.owners = self.owners[is_start]
            kinds = kinds[is_start]
        self.kinds = kinds * (kinds <= reading)
        self.lengths = np.bincount(self.owners)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def windows(
        self, widths: Collection[int], span: slice
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (width, start indices, hashes) for the n-grams of each width that start within ``span``."""
        extended_span = slice(span.start, span.stop + max(widths) - 1)
        text_indices = self.owners[extended_span]
        kinds = self.kinds[extended_span]
        symbols = np.where(kinds == WORD, self.values[extended_span], kinds)
        hashes = np.full(span.stop - span.start, self.reading + 1, np.uint64)
        for width in range(1, max(widths) + 1):
            hashes = hashes[: max(len(symbols) - width + 1, 0)]
            last_tokens = slice(width - 1, width - 1 + len(hashes))
            hashes *= characters.HASH_BASE
            hashes += symbols[last_tokens]
            if width in widths:
                starts = np.flatnonzero(
                    text_indices[: len(hashes)] == text_indices[last_tokens]
                )
                yield width, starts + span.start, mix64(hashes[starts]).view(np.int64)


def _tokenize_words(text_indices: np.ndarray, texts: Sequence[str]) -> Tokens:
    joined = ConcatenatedTexts(texts)
    shapes = joined.through(_SHAPES)
    inner_codes = joined.codes[1:-1]
    in_number = shapes == DIGIT
    in_number[1:-1] |= (
        in_number[:-2]
        & in_number[2:]
        & ((inner_codes == ord(".")) | (inner_codes == ord(",")))
    )
    char_classes = (shapes <= UPPER).view(np.int8) - in_number
    unspaced = np.flatnonzero(shapes == _UNSPACED)
    char_classes[unspaced] = 2 + unspaced % 2
    starts, ends = runs(char_classes)

    values = hash_spans(joined.through(characters.LOWER_CASE_TABLE), starts, ends)
    kinds = np.full(len(starts), WORD, np.uint8)
    capitalized = np.flatnonzero(
        (shapes[starts] == UPPER) & (shapes[starts + 1] == LOWER)
    )
    kinds[capitalized[~np.isin(values[capitalized], _NEVER_NAME_HASHES)]] = NAME
    kinds[in_number[starts] | np.isin(values, _NUMBER_HASHES)] = NUMBER
    kinds[np.isin(values, _UNIT_HASHES)] = UNIT

    candidates = (
        np.flatnonzero(
            (kinds[:-1] == NAME) & (kinds[1:] == NAME) & (ends[:-1] + 1 == starts[1:])
        )
        + 1
    )
    continues_name = np.zeros(len(starts), bool)
    continues_name[candidates] = np.isin(
        joined.codes[starts[candidates] - 1], characters.to_code_points(" -")
    )
    return Tokens(
        text_indices.astype(np.int32)[joined.owners(starts)],
        values,
        kinds,
        continues_name,
    )


def _is_number_continuation(words: Tokens) -> np.ndarray:
    """Return the indices of words that continue the preceding number, as in "twenty-five" or "3 hundred six"."""
    text_indices, values, kinds, _ = words
    candidates = (
        np.flatnonzero(
            (kinds[:-1] == NUMBER)
            & (kinds[1:] == NUMBER)
            & (text_indices[:-1] == text_indices[1:])
        )
        + 1
    )
    previous = values[candidates - 1]
    current = values[candidates]
    is_addend = np.isin(previous, [*_TENS_HASHES, *_MULTIPLIER_HASHES]) & np.isin(
        current, _NUMBER_HASHES
    )
    return candidates[is_addend | np.isin(current, _MULTIPLIER_HASHES)]
