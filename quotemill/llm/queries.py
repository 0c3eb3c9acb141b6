"""Predefined corpus queries, each applying an operator to a full table in a data directory.

The tables are `documents` (doc_id, text, lang), `pages` (page_id, url, html), `benchmark` (item_id,
text) and `labels` (doc_id, quality, toxic), each stored at `<data_dir>/<name>.parquet`. Results
contain digests in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import packing, token_files, warc
from quotemill.llm.corpus import read_table, text_or_empty
from quotemill.llm.decontamination import Benchmark, find_contamination
from quotemill.llm.exact_dedup import mark_exact_duplicates
from quotemill.llm.jaccard_join import group_near_duplicates
from quotemill.llm.language_id import identify_languages, train_language_model
from quotemill.llm.license_templates import PHRASES
from quotemill.llm.licenses import scan_licenses
from quotemill.llm.substring_dedup import remove_duplicate_substrings
from quotemill.llm.tokens import resolve_tokenizer_path
from quotemill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from quotemill.operators.skew import salted_join
from quotemill.sources import scratch

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 2
FILE_END_ID = 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, matched by the shortest phrases (base) and by all templates."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches",
        lambda match: match.template.isin([phrase.name for phrase in PHRASES]),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("coverage").alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives with deduplicated payloads and summarise the records."""
    folder = scratch.allocate_temp_path(spark, "archives")
    warc.archive_pages(read_table(spark, data_dir, "pages"), folder)
    return warc.summarise_records(warc.read_chunks(spark, folder))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", _sha256("text")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    chunks = chunk_for_packing(read_table(spark, data_dir, "documents"))
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS).select(*PIECE_COLUMNS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item with at most 20% of its words changed."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return find_contamination(read_table(spark, data_dir, "documents"), benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 50-word passages that occur in earlier documents."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over 5-word shingles."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", "component_size", "kept"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through Huffman-coded token files, returning one row per document."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch.allocate_temp_path(spark, "tokens")
    token_files.write_token_files(
        docs, folder, resolve_tokenizer_path(TOKENIZER), FILE_END_ID
    )
    stored_docs = token_files.read_token_files(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to its path template.

    Pages are joined to labels on the document id at the end of the URL path. A page is bad if its
    document is labelled toxic or low quality, and unlabelled if the id or label is missing.
    """
    doc_id = F.regexp_extract("url", r"^[^?#]*/([0-9]+)(?:\.\w+|/)?(?:[?#]|$)", 1)
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.try_cast("long").alias("doc_id")
    )
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    labels = labels_by_doc.agg(
        (F.max(F.greatest("toxic", 1 - F.col("quality"))) > 0).alias("bad")
    )
    labelled_pages = salted_join(pages, labels, ["doc_id"], ["page_id", "url"], "left")
    return classify_urls(scratch.materialize(labelled_pages), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def chunk_for_packing(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence and add a checksum to each."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    chunks = packing.chunk_documents(
        docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _sha256(text_col: str) -> Column:
    return F.sha2(text_or_empty(text_col).cast("binary"), 256)
