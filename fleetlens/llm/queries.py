"""Jobs that run the corpus operators on a data directory with their production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``pages`` (``page_id``, ``url``, ``html``),
``benchmark`` (``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations`` (``conv_id``,
``turn``, ``role``, ``text``). See each operator's docstring for how it handles null, empty and duplicate rows.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.conversation_repair import repair_conversations
from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.html_extraction import extract_main_text
from fleetlens.llm.language_id import fit_language_models, identify_languages
from fleetlens.llm.lm_scoring import score_documents
from fleetlens.llm.near_duplicates import find_near_duplicates
from fleetlens.llm.nearest_neighbours import build_index, search
from fleetlens.llm.packing import split_into_pieces, pack_pieces, compute_shard_count
from fleetlens.llm.quality import assess_quality
from fleetlens.llm.spelling_variants import group_spelling_variants, extract_words
from fleetlens.llm.stored_index import StoredIndex
from fleetlens.llm.surrogates import replace_personal_data
from fleetlens.llm.token_store import (
    read_token_store,
    with_binary_ids,
    write_token_store,
)
from fleetlens.llm.tokenization import TokenizerSpec
from fleetlens.llm.url_filter import UrlRule, filter_urls
from fleetlens.sources.schemas import table_path
from fleetlens.storage import unique_scratch_path

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
TOKENIZER_NAME = "word_bpe_49k.json"
PACKING_END_ID = 0
STORE_END_ID = 2
# Spark redacts config keys containing "secret" in its logs.
SURROGATE_SECRET_CONFIG_KEY = "spark.fleetlens.surrogates.secret"
_DEFAULT_SURROGATE_KEY = "fleetlens"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public and only suitable for testing."""
    return spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, _DEFAULT_SURROGATE_KEY)


def load_encoding(eos_id: int, tokenizer_file: str | None = None) -> TokenizerSpec:
    """Load ``tokenizer_file``, falling back to the default tokenizer in ``TOKENIZER_DIR``."""
    return TokenizerSpec.load(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        eos_id,
    )


def with_checksum(df: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of the binary ``ids`` column."""
    return df.withColumn("ids_crc32", F.crc32("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's trust and distrust scores."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, line and cleaning metrics, and whether it passes the quality filter."""
    return (
        assess_quality(read_table(spark, data_dir, "documents"))
        .select("doc_id", "quality.*")
        .drop("clean_text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents (EOS token id 0) into 2048-token sequences and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(documents, load_encoding(PACKING_END_ID, tokenizer_file))
    return pack_pieces(
        with_checksum(pieces).drop("ids"), compute_shard_count(documents)
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the tokenized documents (EOS token id 2) to an ORC store, then read it back and return checksums."""
    store_path = output_dir or unique_scratch_path(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        load_encoding(STORE_END_ID, tokenizer_file),
    )
    return with_checksum(with_binary_ids(read_token_store(spark, store_path))).drop(
        "ids"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on two of three folds."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    models = fit_language_models(documents.where("NOT held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), models)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and return the text with the entity count and spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(documents, get_surrogate_key(spark))
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        "entities",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, query_step: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of ``query_step``, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.where(F.col("vec_id") % query_step == 0)
    )


def indexed_neighbours(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the vectors into the stored index and find the ten nearest neighbours of each in the full index."""
    vectors = read_table(spark, data_dir, "embeddings")
    stored_index = StoredIndex(
        spark, f"{output_dir or unique_scratch_path(spark, 'output')}/index"
    )
    stored_index.update(vectors)
    return search(
        build_index(vectors) if stored_index.is_new() else stored_index.open(), vectors
    )


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that repair its structure."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).report()


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of each conversation after the minimum-cost structural repair."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word in the documents to its canonical spelling."""
    return group_spelling_variants(
        extract_words(read_table(spark, data_dir, "documents"))
    )


# Jobs that produce results per document or page.
DOCUMENT_JOBS = (
    url_verdicts,
    page_texts,
    predicted_languages,
    quality_verdicts,
    language_model_scores,
    near_duplicate_classes,
    benchmark_contamination,
    pseudonymized_texts,
    packed_pieces,
    stored_token_ids,
)
JOBS = (
    *DOCUMENT_JOBS,
    nearest_embeddings,
    indexed_neighbours,
    conversation_audits,
    repaired_turns,
    spelling_groups,
)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. A null id belongs to every fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))
