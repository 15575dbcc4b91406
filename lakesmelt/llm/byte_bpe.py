"""Linear-time byte-level BPE that produces the same token ids as standard rank-based merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair's bytes alone encode to those two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder therefore uses greedy longest-match with backtracking instead of replaying merges.
"""

import base64
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.llm.documents import with_struct_fields
from lakesmelt.llm.kernels import apply_kernel
from lakesmelt.llm.ragged import (
    binary_array,
    lengths_to_bounds,
    flat_bytes,
    list_array,
    struct_array,
)
from lakesmelt.llm.words import WHITE_SPACE, TokenCache, find_punctuation_after_letters
from lakesmelt.storage import read_text

# Pre-tokenisation pattern: contractions, words, numbers, punctuation and whitespace. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_WHITE_SPACE = np.isin(
    np.arange(256), list(WHITE_SPACE + b"\xc2\xe1\xe2\xe3")
)
_PAIR_CACHE_SIZE = 500_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its rank per line."""
    lines = map(str.split, read_text(spark, path).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_texts(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full ``text``, without a shuffle.

    Null or empty text yields no tokens. Special tokens are treated as plain text. Each row is encoded independently,
    regardless of its other columns. An existing ``token_ids`` column is replaced. Empty input yields empty output.
    """
    ids = apply_kernel(
        documents.sparkSession, Encoder(ranks), F.col("text"), "array<int>"
    )
    return documents.withColumn("token_ids", ids)


def decode_tokens(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``: empty for a null list, null for a null or unknown id."""
    decoded = apply_kernel(
        documents.sparkSession, Decoder(ranks), F.col("token_ids"), "binary"
    )
    return documents.withColumn("decoded", decoded)


def encode_and_decode(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Equivalent to ``encode_texts`` followed by ``decode_tokens``, using one Python worker per task instead of two."""
    encoder, decoder = Encoder(ranks), Decoder(ranks)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        return struct_array(token_ids=ids, decoded=decoder(ids))

    return_type = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        documents,
        apply_kernel(documents.sparkSession, round_trip, F.col("text"), return_type),
    )


class Decoder:
    """Decodes lists of token ids into bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return pc.binary_join(
            list_array(
                tokens,
                lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )


class Encoder:
    """Encodes texts as token ids. Bytes are stored as Latin-1 strings because the automaton searches strings."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._compatibility: dict[str, dict[str, bool]] = defaultdict(dict)
        self._judged_pairs = 0
        self._cache = TokenCache()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        # A match always starts at a space followed by non-whitespace, and at punctuation following a letter. Texts
        # can therefore be split at those positions into phrases, most of which are already cached.
        content, text_bounds = flat_bytes(texts)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_bounds] = True
        is_boundary[
            spaces[
                ~_MAY_START_WHITE_SPACE[content[spaces + 1]] & ~is_boundary[spaces + 1]
            ]
        ] = True
        is_boundary[find_punctuation_after_letters(content)] = True
        bounds = np.flatnonzero(is_boundary)
        return self._cache.encode(
            binary_array(content, bounds),
            bounds.searchsorted(text_bounds),
            self._encode_phrases,
        )

    def _encode_phrases(self, phrases: list[str]) -> pa.ListArray:
        tokens, bounds = [], [0]
        for phrase in phrases:
            for piece in self._pattern.findall(phrase):
                tokens += self._tokens(piece.encode().decode("latin-1"))
            bounds.append(len(tokens))
        return list_array(
            np.fromiter(map(self._ranks.get, tokens), np.int32, len(tokens)),
            np.array(bounds),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each token to its longest proper prefix in the vocabulary, or to an empty string for a single byte."""
        return {
            token: next(
                (
                    token[:end]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in self._ranks
                ),
                "",
            )
            for token in self._ranks
        }

    def _tokens(self, piece: str) -> list[str]:
        """Split ``piece`` into its unique sequence of compatible tokens.

        Only one such sequence reaches each position, so no position is entered twice and the running time is linear.
        """
        if piece in self._ranks:
            return [piece]
        longest_match = [""] * (len(piece) + 1)
        for end_index, token in self._automaton.iter(piece):
            longest_match[end_index + 1 - len(token)] = token
        tokens: list[str] = []
        position, token = 0, longest_match[0]
        while position < len(piece):
            if not token:
                position -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
            elif not tokens or self._compatible(tokens[-1], token):
                tokens.append(token)
                position += len(token)
                token = longest_match[position]
            else:
                token = self._shorter[token]
        return tokens

    def _compatible(self, left: str, right: str) -> bool:
        is_compatible = self._compatibility[left].get(right)
        if is_compatible is None:
            self._judged_pairs += 1
            if self._judged_pairs % _PAIR_CACHE_SIZE == 0:
                self._compatibility.clear()
            is_compatible = self._compatibility[left][right] = self._merged(
                left + right
            ) == [left, right]
        return is_compatible

    def _merged(self, pair: str) -> list[str]:
        """Apply BPE merges to the bytes of two concatenated tokens in rank order, leftmost first on ties."""
        parts = list(pair)
        get_rank = self._ranks.get
        no_merge = float("inf")
        ranks = [get_rank(pair[i : i + 2], no_merge) for i in range(len(pair) - 1)]
        while (min_rank := min(ranks, default=no_merge)) < no_merge:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts
