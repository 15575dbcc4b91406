"""Word-level and document-level language identification for text that may be code-switched.

A conditional random field (CRF) scores each word by its affixes, character n-grams and lexicon membership, and
models language transitions between adjacent words. Each document has only one label, so code-switched training
sequences are synthesised by concatenating word spans from different documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.llm.crf import ChainModel, Trainer
from lakesmelt.llm.documents import with_struct_fields
from lakesmelt.llm.kernels import apply_kernel, slice_by_size
from lakesmelt.llm.ragged import (
    lengths_to_bounds,
    flat_bytes,
    list_array,
    owners,
    concat_ranges,
    find_run_bounds,
    struct_array,
)
from lakesmelt.llm.words import ASCII_NON_LETTERS, combine_hashes, split_words
from lakesmelt.operators.joins import lookup_join
from lakesmelt.workspace import materialise

UNDETERMINED = "und"

_RESULT_SCHEMA = "struct<lang_pred:string,score:double,segments:array<struct<start:bigint,end:bigint,lang:string>>>"
_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 4
_SECTION_WORDS = 128
_OVERSAMPLING_MARGIN = 30
# Maximum number of label probabilities held in memory at once during inference.
_MAX_CELLS = 2**22


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and training hyperparameters.

    The sample is capped at ``documents`` rows in total, ``per_language`` rows per language and ``excerpt_chars``
    code points per row. ``switch_rate`` is the per-word probability that a sequence switches to a random document.
    """

    documents: int = 4000
    per_language: int = 400
    excerpt_chars: int = 2000
    lexicon_words: int = 500
    steps: int = 120
    chains_per_step: int = 96
    chain_words: int = 32
    switch_rate: float = 0.05
    seed: int = 0


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> "LanguageModel":
    """Train a model on the ``text`` and ``lang`` columns of a bounded sample, balanced across languages.

    Sampling is hash-based, so it does not depend on partitioning. Rows with a null ``lang`` or no letters are
    ignored, and duplicates count once. If no usable rows remain, the model predicts ``und`` for every text.
    """
    sample = sorted(_sample_excerpts(labelled_df, config).collect())
    languages = sorted({lang for lang, _ in sample})
    words = _Spellings.of(pa.array([text for _, text in sample], pa.string()))
    labels = np.array([languages.index(lang) for lang, _ in sample], np.int64)[
        owners(words.bounds)
    ]
    counts = [
        np.bincount(words.codes[labels == label]) for label in range(len(languages))
    ]
    top_codes = [
        np.argsort(-count, kind="stable")[
            : min(config.lexicon_words, np.sum(count > 1))
        ]
        for count in counts
    ]
    crf = ChainModel.blank(len(languages), 2**_HASH_BITS + len(languages))
    model = LanguageModel(
        languages, [words.distinct.take(codes) for codes in top_codes], crf
    )
    if len(labels):
        _train(model, words, labels, config)
    return model


def identify_languages(documents: DataFrame, model: "LanguageModel") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns predicted from the full ``text``, without a shuffle.

    The score is the expected fraction of words in the predicted language; ties are broken alphabetically. A
    segment is a run of words with the same ``lang``, with ``start`` and ``end`` offsets in code points. Text that
    is null or has no letters gets ``und`` with score 0. Each text is one sequence regardless of length, and empty
    input gives empty output. Predictions depend only on the text, so duplicate rows get the same result.
    Existing columns with these three names are overwritten.
    """
    return with_struct_fields(
        documents,
        apply_kernel(
            documents.sparkSession, model, F.make_valid_utf8("text"), _RESULT_SCHEMA
        ),
    )


@dataclass(frozen=True)
class _Spellings:
    """Dictionary-encoded words that contain a letter, with code point offsets. ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Spellings":
        words = split_words(texts, ASCII_NON_LETTERS, lower=True)
        encoded = words.to_arrow().view(pa.string()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
            zero_copy_only=False
        )
        valid_idx = np.flatnonzero(has_letter[codes])
        continuation_offsets = np.flatnonzero(words.content & 0xC0 == 0x80)
        starts, ends, text_starts = (
            byte_offsets - continuation_offsets.searchsorted(byte_offsets)
            for byte_offsets in (
                words.starts[valid_idx],
                words.ends[valid_idx],
                words.text_bounds,
            )
        )
        bounds = valid_idx.searchsorted(words.bounds)
        text_starts = text_starts[owners(bounds)]
        return cls(
            pc.utf8_lower(encoded.dictionary),
            codes[valid_idx],
            bounds,
            starts - text_starts,
            ends - text_starts,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier whose size is fixed by its ``languages``, their frequent-word lexicons and the CRF."""

    languages: list[str]
    lexicons: list[pa.Array]
    chains: ChainModel

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature indices and their per-word bounds.

        Each word is padded with spaces, so n-grams that include a space represent its prefixes and suffixes.
        """
        padded_words = pc.binary_join_element_wise("", words, "", " ")
        chars = np.frombuffer(
            flat_bytes(padded_words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        bounds = lengths_to_bounds(pc.utf8_length(padded_words).to_numpy())
        remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(chars))
        padded_chars = np.pad(chars, (0, _MAX_NGRAM_LENGTH)).astype(np.uint64)
        ngrams = np.empty((len(chars), _MAX_NGRAM_LENGTH), np.int32)
        hashes = np.zeros(len(chars), np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = combine_hashes(hashes, padded_chars[offset : offset + len(chars)])
            ngrams[:, offset] = hashes >> np.uint64(64 - _HASH_BITS)
        features = ngrams[np.arange(_MAX_NGRAM_LENGTH) < remaining_chars[:, None]]
        bounds = lengths_to_bounds(np.minimum(remaining_chars, _MAX_NGRAM_LENGTH))[
            bounds
        ]

        in_lexicon = [
            pc.is_in(words, value_set=lexicon).to_numpy(zero_copy_only=False)
            for lexicon in self.lexicons
        ]
        word_idx, lexicon_idx = np.nonzero(np.column_stack(in_lexicon))
        features = np.insert(features, bounds[word_idx], 2**_HASH_BITS + lexicon_idx)
        return features.astype(np.intp), bounds + lengths_to_bounds(
            np.sum(in_lexicon, axis=0)
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = _Spellings.of(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        labels, totals = self._label(words)
        word_counts = np.diff(words.bounds)
        text_idx = owners(words.bounds)
        label_names = pa.array([*self.languages, UNDETERMINED])
        segment_bounds = find_run_bounds(labels, text_idx)
        first = segment_bounds[:-1]
        last = segment_bounds[1:] - 1
        segments = struct_array(
            start=words.starts[first],
            end=words.ends[last],
            lang=label_names.take(labels[first]),
        )
        return struct_array(
            lang_pred=label_names.take(
                np.where(word_counts > 0, totals.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(totals.max(axis=1) / np.maximum(word_counts, 1), 1).round(
                6
            ),
            segments=list_array(segments, first.searchsorted(words.bounds)),
        )

    def _label(self, words: _Spellings) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely label for each word and the expected word count per text and label."""
        section_counts = -(-np.diff(words.bounds) // _SECTION_WORDS)
        labels = [np.empty(0, np.int64)]
        totals = np.zeros((len(section_counts), max(len(self.languages), 1)))
        if len(words.codes) == 0:
            return labels[0], totals
        text_idx = owners(lengths_to_bounds(section_counts))
        starts = (
            words.bounds[text_idx]
            + concat_ranges(np.zeros_like(section_counts), section_counts)
            * _SECTION_WORDS
        )
        positions = starts + np.arange(_SECTION_WORDS)[:, None]
        text_ends = words.bounds[text_idx + 1]
        codes = np.where(
            positions < text_ends, words.codes.take(positions, mode="clip"), -1
        )
        potentials = self.chains.potentials(*self.features(words.distinct)).astype(
            np.float64
        )
        forward_msgs, backward_msgs = self.chains.messages(
            potentials, codes, starts + _SECTION_WORDS < text_ends
        )
        for batch in slice_by_size(
            np.full(len(starts), _SECTION_WORDS * len(self.languages)), _MAX_CELLS
        ):
            step_potentials = potentials.take(codes[:, batch], axis=1).transpose(
                1, 0, 2
            )
            mask = codes[:, batch] >= 0
            step_potentials[0] *= forward_msgs[:, batch]
            step_potentials[-1] *= backward_msgs[:, batch]
            marginals, _ = self.chains.forward_backward(step_potentials, mask)
            labels.append(marginals.argmax(axis=1).T[mask.T])
            np.add.at(totals, text_idx[batch], marginals.sum(axis=0).T)
        return np.concatenate(labels), totals


def _sample_excerpts(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, and excerpt each at a hash-derived offset."""
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.select(
        F.col("lang").cast("string"),
        "text",
        F.xxhash64("text", F.lit(config.seed)).alias("draw"),
    )
    # Sample on the keys alone, without the text column. Hashes are uniform, so a language's row count gives a hash
    # threshold that sends only about twice the required rows to the single task that ranks them.
    keys_df = materialise(hashed_df.select("lang", "draw").distinct(), "lots")
    is_below_threshold = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) < 2 * config.per_language + _OVERSAMPLING_MARGIN
    keys_df = lookup_join(keys_df, keys_df.groupBy("lang").count(), ["lang"]).filter(
        is_below_threshold
    )
    # Select round-robin across languages so that a rare language's unused quota goes to the others.
    keys_df = keys_df.withColumn(
        "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    keys_df = (
        keys_df.filter(F.col("turn") <= config.per_language)
        .orderBy("turn", "draw")
        .limit(config.documents)
    )
    max_offset = F.greatest(F.length("text") - config.excerpt_chars, F.lit(0))
    excerpt = F.substring(
        "text", (F.pmod("draw", max_offset + 1) + 1).cast("int"), config.excerpt_chars
    )
    return (
        hashed_df.join(F.broadcast(keys_df), ["lang", "draw"], "left_semi")
        .select("lang", excerpt)
        .distinct()
    )


def _train(
    model: LanguageModel, words: _Spellings, labels: np.ndarray, config: TrainingConfig
) -> None:
    """Train the CRF on synthetic sequences that occasionally switch to a random word in a random language."""
    rng = np.random.default_rng(config.seed)
    trainer = Trainer(model.chains)
    features, bounds = model.features(words.distinct)
    language_bounds = find_run_bounds(labels)
    shape = config.chain_words, config.chains_per_step
    steps = np.arange(config.chain_words)[:, None]
    for _ in range(config.steps):
        language_idx = rng.integers(len(language_bounds) - 1, size=shape)
        switch_targets = rng.integers(
            language_bounds[language_idx], language_bounds[language_idx + 1]
        )
        last_switch = np.maximum.accumulate(
            np.where(rng.random(shape) < config.switch_rate, steps, 0)
        )
        positions = (
            np.take_along_axis(switch_targets, last_switch, axis=0)
            + steps
            - last_switch
        ) % len(labels)
        codes = words.codes[positions].ravel()
        sizes = bounds[codes + 1] - bounds[codes]
        trainer.step(
            features[concat_ranges(bounds[codes], sizes)],
            lengths_to_bounds(sizes),
            labels[positions],
        )
