"""Vectorized tokenization, hashing and lookups for batches of texts, using flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

WHITE_SPACE = " \t\n\v\f\r"
HASH_BASE = 0x9E3779B97F4A7C15

# Polynomial hashes modulo 2**64 collide on some regular strings of 1,024 or more characters.
_LONG_WORD_CHARS = 256


class TokenizedTexts:
    """Offsets and 64-bit hashes of all words in a batch of texts.

    ``codes`` holds the code points of the texts, each followed by a line feed. Word ``i`` is
    ``codes[starts[i]:ends[i]]`` and belongs to text ``text_of[i]``. Text ``t`` has ``counts[t]``
    words, from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[str], is_word_char: Callable[[np.ndarray], np.ndarray]
    ):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        boundaries = np.flatnonzero(np.diff(is_word_char(self.codes), prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self._origins = prefix_sums(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.bounds = np.searchsorted(self.starts, self._origins)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self._powers = np.cumprod(np.full(len(self.codes), HASH_BASE, np.uint64))
        self._sums = prefix_sums(self._powers * self.codes)
        self.hashes = self.hashes_up_to(self.ends)
        # Single-entry cache for ``span``: (text index, each character's case-folded end offset).
        self._unfolded = (-1, None)

    @classmethod
    def spaced(cls, texts: Sequence[str]) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, preserving case."""
        return cls(texts, lambda codes: (codes != 32) & ((codes < 9) | (codes > 13)))

    @classmethod
    def folded(cls, texts: Sequence[str]) -> TokenizedTexts:
        """Case-fold the texts and tokenize them into runs of Unicode letters and digits."""
        return cls([text.casefold() for text in texts], _is_alphanumeric)

    def hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        """Hash the prefix of each word up to its offset in ``ends``."""
        size = len(self.codes)
        starts = self.starts
        lengths = ends - self.starts
        poly_hashes = (self._sums[ends] - self._sums[starts]) * self._powers[
            size - 1 - starts
        ]
        poly_hashes *= np.uint64(pow(HASH_BASE, -size, 1 << 64))
        hashes = splitmix64(poly_hashes + lengths.view(np.uint64))
        for i in np.flatnonzero(lengths > _LONG_WORD_CHARS):
            hashes[i] = xxhash.xxh3_64_intdigest(self.codes[starts[i] : ends[i]])
        return hashes

    def span(self, first: int, last: int, original: str) -> tuple[int, int]:
        """Return the character span of words ``first`` to ``last``, before any case folding."""
        text_idx = self.text_of[first]
        offset, next_offset = self._origins[text_idx : text_idx + 2]
        start = int(self.starts[first] - offset)
        end = int(self.ends[last] - offset)
        if next_offset - offset - 1 == len(original):
            return start, end
        if self._unfolded[0] != text_idx:
            self._unfolded = text_idx, np.cumsum(
                [len(char.casefold()) for char in original]
            )
        start, last_char_idx = np.searchsorted(
            self._unfolded[1], [start, end - 1], side="right"
        )
        return int(start), int(last_char_idx) + 1


class HashLookup:
    """Binary search over a sorted set of hashes, with a bitmap prefilter to reject most misses."""

    def __init__(self, members: np.ndarray):
        prefix_bits = min(len(members).bit_length() + 7, 26)
        self._members = members
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(1 << prefix_bits, bool)
        self._taken[members >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their indices in the set."""
        candidates = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        member_indices = np.searchsorted(self._members, hashes[candidates])
        is_match = self._members.take(member_indices, mode="clip") == hashes[candidates]
        return candidates[is_match], member_indices[is_match]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return prefix sums along axis 0, starting at zero: ``sums[b] - sums[a]`` sums a slice."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, stop)`` for each pair of start and stop."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def _is_alphanumeric(codes: np.ndarray) -> np.ndarray:
    alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
    return np.strings.isalnum(alphabet).take(codes)
