"""Queries that run each operator over its full standard table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from lensgraft.llm import language, mixing, multi_index, packing, quotations
from lensgraft.llm.main_text import extract_main_text
from lensgraft.llm.near_duplicates import group_near_duplicates
from lensgraft.llm.repeats import find_repeats
from lensgraft.llm.tables import read_table
from lensgraft.llm.tokens import read_tokenizer
from lensgraft.llm.top_k import top_inner_products
from lensgraft.llm.url_filter import classify_urls
from lensgraft.llm.url_lists import ALLOW, BLOCK, create_url_rules

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
MIXTURE = mixing.Mixture(weights=(5, 2, 1), budget=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
SEPARATOR_ID = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to association rules mined from the matched pages."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def conversations_in_reply_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with quotes stripped, along with its parent turn and position in reply order."""
    return quotations.link_replies(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture 1.5 times the size of the corpus."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size as taken", "copies"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors by multi-index hashing for the 10 nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = multi_index.fit_codes(vectors, k=10)
    return multi_index.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), 10, codes
    )


HIGHEST_INNER_PRODUCTS_SQL = """
WITH weighted AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.weights, other.weights)::BIGINT AS score
    FROM weighted AS query JOIN weighted AS other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors, quantized to steps of 1/256, for the top 5 by inner product for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, returning per-document removal counts and a hash of the remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them. The rest are ``held_out`` for evaluation."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter("not held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, two.doc_id AS partner, count(*) AS n_common
    FROM shingles AS one JOIN shingles AS two ON one.shingle = two.shingle AND one.doc_id <> two.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS two ON two.doc_id = partner
    WHERE 100 * n_common >= 90 * (one.n_shingles + two.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY sizes.doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and match count, using 3-word shingles and a Jaccard threshold of 0.9."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in 4096-token sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    segments = packing.split_into_segments(
        docs, read_tokenizer(spark, TOKENIZER_FILE), SEPARATOR_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
