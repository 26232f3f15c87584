"""Vectorized character classification and hashing over texts concatenated into one code point array."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex

# Character classes. Caseless letters and combining marks are treated as lowercase.
LOWER, UPPER, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)
_KIND_PATTERNS = {
    LOWER: r"[\p{L}\p{M}]",
    UPPER: r"[\p{Lu}\p{Lt}]",
    DIGIT: r"\p{N}",
    SPACE: r"\s",
    PUNCTUATION: r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}()]",
}
# Unicode has no letters, digits or spaces beyond its first four planes.
TABLE_SIZE = 0x40000
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of code points to a string; the inverse of ``to_code_points``."""
    return (
        code_points.astype(np.uint32, copy=False)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


def find_matching_code_points(pattern: str) -> np.ndarray:
    """Return the code points that match a regex character class."""
    return to_code_points(
        "".join(regex.findall(f"{pattern}+", from_code_points(np.arange(TABLE_SIZE))))
    )


def build_class_table(patterns: Mapping[int, str], default: int) -> np.ndarray:
    """Build a lookup table from each code point to the key of its last matching pattern, or ``default``."""
    table = np.full(TABLE_SIZE, default, np.uint8)
    for char_class, pattern in patterns.items():
        table[find_matching_code_points(pattern)] = char_class
    return table


def _build_lower_case_table() -> np.ndarray:
    table = np.arange(TABLE_SIZE, dtype=np.uint32)
    upper_codes = np.flatnonzero(CHAR_KINDS == UPPER)
    table[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    return table


CHAR_KINDS = build_class_table(_KIND_PATTERNS, SYMBOL)
LOWER_CASE_TABLE = _build_lower_case_table()


class ConcatenatedTexts:
    """A batch of concatenated texts, each terminated by a newline."""

    def __init__(self, texts: Sequence[str]):
        self.count = len(texts)
        self.text = "\n".join([*texts, ""])
        self.codes = to_code_points(self.text)
        self.lengths = np.fromiter(map(len, texts), np.int64, self.count)
        self.ends = np.cumsum(self.lengths + 1)

    def through(self, table: np.ndarray) -> np.ndarray:
        """Map every character through a lookup table indexed by code point."""
        return table.take(self.codes, mode="clip")

    def owners(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the text index for each of the ascending ``positions`` (every character by default)."""
        ends = self.ends if positions is None else np.searchsorted(positions, self.ends)
        return np.repeat(np.arange(self.count), np.diff(ends, prepend=0))

    def distinct_pieces(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split at ``starts`` and return the distinct pieces as UTF-8, with each piece's dictionary index."""
        data = self.text.encode()
        is_first_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        offsets = np.append(np.flatnonzero(is_first_byte)[starts], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        return (
            pieces.dictionary.to_numpy(zero_copy_only=False),
            pieces.indices.to_numpy(),
        )


def runs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of equal non-zero values."""
    zero = classes.dtype.type(0)
    boundaries = np.flatnonzero(np.diff(classes, prepend=zero, append=zero))
    is_nonzero = classes[boundaries[:-1]] != zero
    return boundaries[:-1][is_nonzero], boundaries[1:][is_nonzero]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each span of ``values`` using prefix sums."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(np.cumprod(np.full(len(values), HASH_BASE)) * values, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(len(values), _INVERSE_BASE))[starts]
    )
