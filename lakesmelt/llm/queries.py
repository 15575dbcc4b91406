"""Queries that run the corpus operators on a data directory with production settings.

Texts, ids and spans are reported as digests, so that two runs can be compared without moving the corpus.
Queries that can be expressed in SQL have a DuckDB equivalent in the adjacent ``<QUERY>_SQL`` constant.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.llm.byte_bpe import encode_and_decode, read_ranks
from lakesmelt.llm.decontamination import find_contamination
from lakesmelt.llm.language import fit_language_model, identify_languages
from lakesmelt.llm.repeats import remove_repeats
from lakesmelt.llm.secrets import RULES, find_secrets
from lakesmelt.llm.sharding import Topology, assign_shards, get_shard_id
from lakesmelt.llm.simhash import near_duplicate_groups
from lakesmelt.llm.token_store import TextTokenizer, read_token_store, write_token_store
from lakesmelt.llm.vector_search import quantise, top_inner_products
from lakesmelt.storage import read_text
from lakesmelt.workspace import generate_temp_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to the file ``name`` in ``folder``, which defaults to the local ``$TOKENIZER_DIR``."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("Set TOKENIZER_DIR to the folder with the vocabulary files")
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    ranks = read_ranks(spark, vocabulary_path(BYTE_VOCABULARY))
    decoded_df = encode_and_decode(read_table(spark, data_dir, "documents"), ranks)
    return decoded_df.select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by a previously seen 20-gram, and a digest of the rest."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), kept AS (
    SELECT doc_id, place, word FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id) GROUP BY doc_id, n_words
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and counts, including how many are live (specific to a few owners)."""
    secrets = F.col("secrets")
    kinds = [rule.kind for rule in RULES if rule.certain]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        _count(F.filter(secrets, lambda secret: secret["live"])).alias("n_live"),
        _count(F.filter(secrets, lambda secret: ~secret["live"])).alias("n_examples"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by quantised inner product, excluding itself."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store, read it back and return each document's offset, token count and checksum."""
    tokenizer = TextTokenizer(
        read_text(spark, vocabulary_path(WORD_VOCABULARY)), by_word=True
    )
    path = generate_temp_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"), path, tokenizer, END_OF_DOCUMENT
    )
    return read_token_store(spark, path, as_bytes=True).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by a benchmark 10-gram, and a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS length FROM benchmark WHERE length > 0
), windows AS (
    SELECT item_id, length, unnest([words[i + 1 : i + length] FOR i IN range(len(words) - length + 1)]) AS passage
    FROM items
), texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + length)) AS hit
    FROM (SELECT doc_id, place, words[:length] AS passage FROM ahead, (SELECT DISTINCT length FROM items))
    JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards, and its shard after scaling out by one."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + RECORD_HEADER_BYTES
    documents = read_table(spark, data_dir, "documents")
    records = documents.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded_df = assign_shards(
        records.withColumn("law", F.lit("key")), Topology.even(SHARDS)
    )
    return sharded_df.withColumn(
        "grown_shard", get_shard_id(F.col("doc_id"), Topology.even(SHARDS + 1))
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")
