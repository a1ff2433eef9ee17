"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the source table directory.
Every stage except the last returns a subset of its input rows with all columns preserved.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartcue.llm.decontamination.leaks import drop_contaminated
from chartcue.llm.exact_dedup import drop_exact_duplicates
from chartcue.llm.near_dedup.groups import drop_near_duplicates
from chartcue.llm.queries import (
    TOXICITY_THRESHOLD,
    WORD_TOKENIZER,
    read_table,
    toxicity_model,
)
from chartcue.llm.runtime import materialize
from chartcue.llm.tokens.bpe import BpeTokenizer, with_round_trip
from chartcue.llm.tokens.spec import tokenizer_path
from chartcue.llm.toxicity.classifier import drop_toxic
from chartcue.session import build_session
from chartcue.sources.scratch import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the source's labelled documents.

    Each row is scored on its text alone. Null or empty text scores the base rate.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id (nulls last).

    Texts are linked if the Jaccard similarity of their five-word shingles is at least 0.8. Texts
    that are null or have no words are never linked and always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the source's benchmark. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `n_tokens`, packed `token_ids` and `decoded` text.

    Null or empty text produces no tokens. Null and duplicate ids are passed through unchanged.
    """
    tokenizer = BpeTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return with_round_trip(docs, tokenizer).select(
        "doc_id", "n_tokens", "token_ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the source's documents, materializing each result as Parquet.

    Only the final output is retained, in the new directory `destination` or a scratch directory.
    """
    destination = destination or scratch_folder(spark, "corpus")
    *filter_stages, (_, encode) = STAGES
    with scratch_scope():
        docs = read_table(spark, sf_dir, "documents")
        for _, apply_filter in filter_stages:
            docs = materialize(apply_filter(spark, docs, sf_dir))
        encode(spark, docs, sf_dir).write.parquet(destination)
    return spark.read.parquet(destination)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("destination", help="a new folder that all executors can reach")
    arguments = parser.parse_args()
    encoded = run(build_session(), arguments.source, arguments.destination)
    print(f"encoded {encoded.count()} documents")
