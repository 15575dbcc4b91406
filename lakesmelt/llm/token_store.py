"""Store a corpus as a single stream of token ids, ordered by ``doc_id`` and packed into patched blocks.

A store is a directory with two Parquet tables, so it works on any file system Spark can write to, and task retries
leave no orphaned files.

``segments`` has one file per range partition (``part``). Each row holds consecutive complete documents: their
``doc_ids`` and ``lengths``, their token ids in ``blocks`` (see ``patched_blocks``), the ``block_starts`` index, and
the ``offset`` of the row's first token within the partition. ``parts`` holds each partition's global offset as
``first_token``. It is written last, so its presence marks the store as complete.
"""

import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lakesmelt.llm.kernels import byte_sizes, share, slice_by_size
from lakesmelt.llm.patched_blocks import pack, unpack
from lakesmelt.llm.ragged import binary_array, lengths_to_bounds, list_array
from lakesmelt.llm.words import TokenCache, split_words, find_punctuation_after_letters
from lakesmelt.sources.literals import literal_rows

_SEGMENTS_SCHEMA = """
    part int, offset bigint, n_tokens bigint, first_id bigint, last_id bigint, doc_ids array<bigint>,
    lengths array<bigint>, block_starts array<bigint>, blocks binary"""
_PARTS_SCHEMA = "part int, first_token bigint"
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = "Words, and\tmore  Words: it's Zürich, Öl's 12th (really)...\n"


class TextTokenizer:
    """Encodes texts using the JSON ``definition`` of a ``tokenizers`` model, without adding special tokens.

    Set ``by_word`` to cache token ids per word. The output is the same, but each worker only calls the library on a
    cache miss. The model must fold case, discard whitespace and never form a token across whitespace or between a
    letter and the punctuation after it. A model that fails this check on a probe text is rejected.
    """

    def __init__(self, definition: str, by_word: bool = False) -> None:
        self._definition = definition
        self._cache = TokenCache() if by_word else None
        if by_word and self(pa.array([_PROBE_TEXT])).to_pylist() != [
            self._whole_text_ids(_PROBE_TEXT)
        ]:
            raise ValueError("This model gives other ids for a text than for its words")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_cache": self._cache}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(
                map(self._whole_text_ids, texts.to_pylist()), pa.list_(pa.int32())
            )
        words = split_words(texts)
        content = words.content[words.in_word]
        word_bounds = lengths_to_bounds(words.ends - words.starts)
        # An ASCII capital followed by a lowercase letter has no combining accent, so it is safe to lowercase.
        starts = word_bounds[:-1][words.ends - words.starts > 1]
        content[
            starts[
                (content[starts] - ord("A") < 26)
                & (content[starts + 1] - ord("a") < 26)
            ]
        ] += ord("a") - ord("A")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[word_bounds] = is_boundary[
            find_punctuation_after_letters(content)
        ] = True
        splits = np.flatnonzero(is_boundary)
        return self._cache.encode(
            binary_array(content, splits),
            splits.searchsorted(word_bounds[words.bounds]),
            self._ids,
        )

    @cached_property
    def _model(self) -> Tokenizer:
        model = Tokenizer.from_str(self._definition)
        model.no_truncation()
        model.no_padding()
        return model

    def _whole_text_ids(self, text: str | None) -> list[int]:
        return self._model.encode(text or "", add_special_tokens=False).ids

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Map each Latin letter to its normalised, pre-tokenized form, which is independent of context."""
        normalizer = self._model.normalizer
        pre_tokenizer = self._model.pre_tokenizer
        letters = {
            code: chr(code) for code in range(256) if _LATIN_WORD.match(chr(code))
        }
        if normalizer:
            letters = {
                code: normalizer.normalize_str(letter)
                for code, letter in letters.items()
            }
        if pre_tokenizer:
            letters = {
                code: pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for code, letter in letters.items()
            }
        return letters

    def _ids(self, words: list[str]) -> pa.ListArray:
        """Return the token ids for each word.

        Latin words need no splitting, so they bypass the library's normaliser and pre-tokenizer, which together
        are slower than the merge step.
        """
        tokenize = self._model.model.tokenize
        ids = []
        bounds = [0]
        for word in words:
            if _LATIN_WORD.fullmatch(word):
                ids += [token.id for token in tokenize(word.translate(self._spellings))]
            else:
                ids += self._whole_text_ids(word)
            bounds.append(len(ids))
        return list_array(np.array(ids, np.int32), np.array(bounds))


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids to the new directory ``path``.

    Null or empty text is stored as just ``end_id``. Null document ids sort last, and rows with duplicate ids are
    all kept in a deterministic order. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    # Include the text hash so a heavily skewed id can span multiple partitions.
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    schema = StructType.fromDDL(_SEGMENTS_SCHEMA)
    encode = partial(
        _encode_segments,
        share(spark, tokenizer),
        end_id,
        percentile,
        to_arrow_schema(schema),
    )
    # Rows exceed a megabyte, so the Parquet writer must check the page size after every row.
    writer = sorted_texts.mapInArrow(encode, schema).write.option(
        "parquet.page.size.row.check.min", 1
    )
    writer.parquet(f"{path}/segments", compression="none")

    segments = spark.read.schema(schema).parquet(f"{path}/segments")
    token_counts = sorted(segments.groupBy("part").agg(F.sum("n_tokens")).collect())
    part_offsets = lengths_to_bounds([count for _, count in token_counts]).tolist()
    parts = [
        (part, offset)
        for (part, _), offset in zip(token_counts, part_offsets, strict=False)
    ]
    literal_rows(spark, parts, _PARTS_SCHEMA).write.parquet(f"{path}/parts")


def read_token_store(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    *,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and ``token_ids``.

    If an inclusive ``id_range`` is given, only the segments and blocks for those documents are decoded. ``as_bytes``
    returns the ids as little-endian uint32 bytes, the layout a training loader memory-maps, instead of an array.
    """
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    if id_range:
        segments = segments.where(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )
    # Small enough to broadcast: one row per file in the store.
    parts = F.broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    with_offsets = segments.join(parts, "part").withColumn(
        "offset", F.col("first_token") + F.col("offset")
    )
    wrap, dtype = (binary_array, "binary") if as_bytes else (list_array, "array<int>")
    return with_offsets.mapInArrow(
        partial(_decode_segments, id_range, wrap),
        f"doc_id bigint, start bigint, token_ids {dtype}",
    )


def _encode_segments(
    tokenizer: Broadcast,
    end_id: int,
    percentile: float,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    part, offset = TaskContext.get().partitionId(), 0
    for batch in batches:
        for row_slice in slice_by_size(byte_sizes(batch["text"])):
            doc_ids = batch["doc_id"][row_slice]
            encoded = tokenizer.value(batch["text"][row_slice])
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
            blocks, block_starts = pack(ids, percentile)
            id_range = pc.min_max(doc_ids).as_py().values()
            row = (
                part,
                offset,
                len(ids),
                *id_range,
                doc_ids.to_pylist(),
                (lengths + 1).tolist(),
                block_starts,
                blocks,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)
            offset += len(ids)


def _decode_segments(
    id_range: tuple[int, int] | None,
    wrap: Callable[..., pa.Array],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            doc_ids = segment["doc_ids"].values
            bounds = lengths_to_bounds(segment["lengths"].values.to_numpy())
            if id_range:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = non_null_ids.searchsorted(id_range[0])
                stop = non_null_ids.searchsorted(id_range[1], "right")
                doc_ids = doc_ids[start:stop]
                bounds = bounds[start : max(start, stop) + 1]
            blocks = segment["blocks"].as_buffer()
            block_starts = segment["block_starts"].values.to_numpy()
            ids = unpack(blocks, block_starts, bounds[0], bounds[-1]).view(np.int32)
            doc_offsets = segment["offset"].as_py() + bounds[:-1]
            token_ids = wrap(ids, bounds - bounds[0])
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": doc_offsets, "token_ids": token_ids}
            )
