"""The operators applied to whole tables: each query takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import byte_bpe, decontamination, filter_audit, language, quality, spelling, surrogates, url_filter, vector_search
from storefront.llm.near_copies import find_near_copies
from storefront.llm.repeated_lines import remove_repeated_lines
from storefront.llm.repeated_phrases import remove_repeated_phrases
from storefront.llm.repeated_strings import remove_repeated_strings

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sha256(column: str | F.Column) -> F.Column:
    return F.sha2(F.col(column).cast("binary") if isinstance(column, str) else column.cast("binary"), 256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them by a checksum of the id."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the token ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    ranks = byte_bpe.load_ranks(spark, path)
    tokens = byte_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), ranks).select(
        "row.doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        "ids",
        "ends",
    )
    return byte_bpe.decode(tokens, ranks).select("doc_id", "n_tokens", "ids_sha256", sha256("decoded").alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge(read(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    forest = quality.fit(docs, read(spark, folder, "labels"))
    return quality.judge(docs, forest).select("row.doc_id", *quality.COUNTS, "base_failed", "kept", "anomaly")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_surrogates(spark: SparkSession, folder: str, key: str = "storefront") -> DataFrame:
    """Every document's text with personal data and secrets replaced. Production runs pass their own key."""
    replaced = surrogates.replace(read(spark, folder, "documents").select("doc_id", "text"), key.encode())
    return replaced.select("row.doc_id", "row.text", "n_replaced")


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat 13-word phrases of earlier documents, and what is left."""
    parsed = remove_repeated_phrases(read(spark, folder, "documents").select("doc_id", "text"))
    return parsed.select("row.doc_id", "n_words", "n_removed", sha256("kept_text").alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in 400-byte strings found more than once, and what is left."""
    cut = remove_repeated_strings(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"), sha256("kept").alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, by its four-word shingles."""
    found = find_near_copies(read(spark, folder, "documents"), shingle=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat earlier lines, exactly or nearly, and what is left."""
    cut = remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_lines", "n_removed", sha256("kept_text").alias("kept_sha256"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the more frequent spelling that each is one edit away from; one run in 97 is misspelt on purpose."""
    words = spelling.count_words(read(spark, folder, "documents"), typo_every=97)
    return spelling.group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, at every step of every order."""
    return filter_audit.audit(filter_audit.judge(read(spark, folder, "documents")), read(spark, folder, "labels"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten closest vectors of every hundredth one, by inner product of components in steps of 1/1024."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), vector_search.to_integers("embedding", 1024).alias("vector"))
    found = vector_search.search(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
