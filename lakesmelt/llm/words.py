"""Vectorised word splitting on batches of UTF-8 text, without allocating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesmelt.llm.ragged import binary_array, lengths_to_bounds, flat_bytes, list_array

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = bytes(code in b".,;:!?" for code in range(256))

# Odd multipliers with well-distributed bits, taken from the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    content: np.ndarray
    text_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

    def to_arrow(self) -> pa.BinaryArray:
        """Return all words, in order, as an Arrow binary array."""
        return binary_array(
            self.content[self.in_word], lengths_to_bounds(self.ends - self.starts)
        )

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    lower: bool = False,
) -> Words:
    """Split texts on runs of ASCII ``separators``. ``lower`` lowercases A-Z only. Null texts yield no words."""
    content, text_bounds = flat_bytes(texts)
    raw = content.tobytes().lower() if lower else content.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    is_boundary = np.ones(len(raw) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(
        np.frombuffer(raw, np.uint8),
        text_bounds,
        in_word,
        starts,
        ends,
        starts.searchsorted(text_bounds),
    )


def find_punctuation_after_letters(content: np.ndarray) -> np.ndarray:
    """Return the offsets of punctuation following an ASCII letter. Splitting there yields far fewer distinct words."""
    offsets = (
        np.flatnonzero(
            np.frombuffer(content[1:].tobytes().translate(_IS_PUNCTUATION), bool)
        )
        + 1
    )
    return offsets[_IS_LETTER[content[offsets - 1]]]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned 64-bit integers."""
    mixed = left * _MULTIPLIERS[0] + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive ``hashes`` in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


class TokenCache:
    """A cache of token ids for previously seen text pieces, capped at approximately ``limit`` bytes.

    Most rare words never recur, so a full cache retains only pieces that were reused since the last eviction.
    """

    def __init__(self, limit: int = 32 * 2**20) -> None:
        self._limit = limit
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._reused = np.zeros(0, bool)

    def _make_room(self) -> None:
        retained = np.flatnonzero(self._reused)[: len(self._reused) // 2]
        self._pieces, self._ids, self._reused = (
            self._pieces.take(retained),
            self._ids.take(retained),
            np.zeros(len(retained), bool),
        )

    def encode(
        self,
        pieces: pa.BinaryArray,
        bounds: np.ndarray,
        encode_misses: Callable[[list[str]], pa.ListArray],
    ) -> pa.ListArray:
        """Return token ids for the texts made up of ``pieces``, passing each cache miss to ``encode_misses`` once."""
        if self._pieces.nbytes + self._ids.nbytes > self._limit:
            self._make_room()
        encoded = pieces.dictionary_encode()
        dict_indices = pc.index_in(self._pieces, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        self._reused[cache_indices[cache_indices >= 0]] = True
        self._reused = np.pad(self._reused, (0, len(misses)))
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = encoded.dictionary.take(misses)
        new_ids = encode_misses(
            [
                piece.decode(errors="replace")
                for piece in new_pieces.to_numpy(zero_copy_only=False)
            ]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                binary_array(new_ids.values.to_numpy(), new_ids.offsets.to_numpy()),
            ]
        )
        # Arrow's memory pool would otherwise retain the old buffers after every concatenation.
        pa.default_memory_pool().release_unused()

        content, piece_bounds = flat_bytes(
            self._ids.take(cache_indices).take(encoded.indices)
        )
        return list_array(content.view(np.int32), piece_bounds[bounds] // 4)
