"""Run each operator on the full tables in a directory, returning digests for large values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.llm.decontamination.leaks import mark_contaminated
from chartcue.llm.exact_dedup import mark_exact_duplicates, sha256
from chartcue.llm.extraction.main_text import extract_main_text
from chartcue.llm.near_dedup.groups import mark_near_duplicates
from chartcue.llm.repeats.suffix_array import remove_repeated_bytes
from chartcue.llm.repeats.suffix_tree import remove_repeated_words
from chartcue.llm.runtime import text_or_empty
from chartcue.llm.tokens.bpe import BpeTokenizer, with_round_trip
from chartcue.llm.tokens.spec import tokenizer_path
from chartcue.llm.tokens.store import read_token_store, tokenize, write_token_store
from chartcue.llm.toxicity.classifier import ToxicityModel, fit_toxicity, score_toxicity
from chartcue.sources.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from the `source` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, source, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, source, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, source, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), toxicity_model(spark, source)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    marked = mark_contaminated(docs, benchmark)
    return marked.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest ID as kept."""
    docs = read_table(spark, source, "documents").withColumn(
        "text_sha256", sha256(text_or_empty())
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, source, "documents")
    marked = mark_near_duplicates(docs, shingle_words=3, threshold=0.85)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_byte_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, returning counts and digests."""
    return remove_repeated_bytes(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents, returning counts and digests."""
    return remove_repeated_words(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha256(F.col("kept_text")).alias("kept_sha256"),
    )


def stored_token_ids(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a scratch token store and read back each document's offset, length and checksum."""
    docs = read_table(spark, source, "documents")
    store_path = scratch_folder(spark, "tokens")
    tokens = tokenize(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=2, id_bytes=2
    )
    write_token_store(tokens, store_path, id_bytes=2)
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trips(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokenizer = BpeTokenizer.from_file(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return with_round_trip(read_table(spark, source, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha256(F.col("token_ids")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )
