"""Training data pipeline: language ID, line and near-duplicate removal, PII redaction, packing.

Each stage takes a session, the previous stage's output, and the table directory. All but the last
return the `documents` schema, so a run can be checkpointed and resumed between any two stages.
Every stage accepts nulls in any column, processes texts without truncation, drops extra columns,
and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from linkloom.llm.corpus import freeing_shuffles
from linkloom.llm.jaccard import drop_near_duplicates
from linkloom.llm.language import identify_languages, learn_languages
from linkloom.llm.line_dedup import remove_duplicate_lines
from linkloom.llm.packing import pack_pieces
from linkloom.llm.pii import redact_pii
from linkloom.llm.queries import checksummed_pieces, read_corpus_table
from linkloom.plans.scratch import keeps_only_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no dominant known language, including null texts and those with no letters.

    Language profiles are trained on the input labels, and `lang` is replaced by the prediction.
    If there are no labels, only texts with no letters are dropped. Duplicate rows get the same
    result.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    profiles = learn_languages(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(docs, profiles)
    identified = predictions.filter(col("language.score") >= MIN_LANGUAGE_SCORE)
    return identified.withColumn("lang", col("language.lang")).select(DOCUMENT_COLUMNS)


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks found in an earlier document, and drop documents left empty as a result.

    Texts that were already null or blank are kept, as is every copy of a duplicate row.
    """
    cleaned = remove_duplicate_lines(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        cleaned.filter((size("removed_blocks") == 0) | col("text").rlike(r"\S"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Documents match if they share 80% of their five-word shingles. Texts that are null or have no
    words never match. Duplicate rows are reduced to one copy.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, percent=80)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags, keeping all rows, including duplicates and null texts."""
    return _recompute_n_chars(redact_pii(docs.select(DOCUMENT_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 2,048-token sequence.

    A null or empty text yields one chunk with the end token. Duplicate rows are each packed.
    """
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", delete_copied_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    with freeing_shuffles(spark):
        return _run_stages(STAGES, spark, sf_dir)


@keeps_only_result
def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, releasing each stage's input once its output is materialized."""
    *upstream_stages, (_, last_stage) = stages
    docs = (
        _run_stages(upstream_stages, spark, sf_dir)
        if upstream_stages
        else read_corpus_table(spark, sf_dir)
    )
    return last_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
