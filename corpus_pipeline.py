"""Pipeline that turns raw documents into packed training sequences using the ``fleetlens.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves the input columns and updates ``n_chars`` whenever ``text`` changes. Extra columns may have any name, and
their nulls are passed through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.expressions import unique_column_name
from fleetlens.llm.near_duplicates import drop_near_duplicates
from fleetlens.llm.packing import split_into_pieces, pack_pieces, compute_shard_count
from fleetlens.llm.quality import assess_quality
from fleetlens.llm.queries import (
    PACKING_END_ID,
    read_table,
    load_encoding,
    get_surrogate_key,
    with_checksum,
)
from fleetlens.llm.surrogates import replace_personal_data
from fleetlens.storage import materialize, release


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest.

    Null and empty texts are dropped as too short. Long texts are evaluated in full, and duplicate rows independently.
    """
    quality_col = unique_column_name(docs, "quality")
    valid_df = assess_quality(docs, output=quality_col).where(
        F.col(quality_col)["kept"]
    )
    return _refresh_char_count(
        valid_df.withColumn("text", F.col(quality_col)["clean_text"]).drop(quality_col)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates, comparing full texts.

    Null and empty texts form one group. Rows with a null id are dropped. If several rows share an id, even with
    different texts, only the one with the lowest text digest can be kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item from ``sf_dir`` anywhere in their text.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) in the full text of each document with surrogate values.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts are unchanged.
    """
    entities_col = unique_column_name(docs, "entities")
    return _refresh_char_count(
        replace_personal_data(docs, get_surrogate_key(spark), output=entities_col).drop(
            entities_col
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece, with its token ``ids`` and their checksum, to a 2048-token sequence.

    A null or empty text yields only the end token, and a long text is split into pieces. All rows are packed, including
    duplicates and rows with a null id. Pieces of equal length are ordered by id. Other columns are dropped.
    """
    return pack_pieces(
        with_checksum(split_into_pieces(docs, load_encoding(PACKING_END_ID))),
        compute_shard_count(docs),
    )


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
