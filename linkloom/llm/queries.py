"""Predefined queries that run the operators on a data directory, replacing bulk output with digests.

Each takes a SparkSession and the data directory. Vocabulary files are read from TOKENIZER_DIR.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    struct,
    transform,
)

from linkloom.llm import bpe
from linkloom.llm.chat import format_chats
from linkloom.llm.chat_repair import FAULTS, repair_conversations
from linkloom.llm.chat_template import parse_window, unescape
from linkloom.llm.corpus import map_rows, repartition_if_small, tokenizer_file
from linkloom.llm.divergence import audit_sources
from linkloom.llm.jaccard import similar_groups
from linkloom.llm.language import identify_languages, learn_languages
from linkloom.llm.line_dedup import remove_duplicate_lines
from linkloom.llm.lm_scoring import score_documents
from linkloom.llm.neighbours import build_index, nearest_neighbours
from linkloom.llm.packing import chunk_documents, pack_pieces
from linkloom.llm.pii import LEARNED_KIND, SEED_PATTERNS, find_pii
from linkloom.llm.quality import evaluate_quality
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.plans.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
REPAIR_COUNTS = [*FAULTS, "cost"]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir))
    round_tripped = bpe.round_trip(docs, tokenizer_file(BYTE_VOCABULARY))
    return round_tripped.select("doc_id", "round_trip.*").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, seed span digest, and all spans as `kind:start:end`."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(pii, s -> s.kind = '{kind}'))) AS n_{kind}"

    seeds_sql = format_spans_sql(f"filter(pii, s -> s.kind != '{LEARNED_KIND}')")
    return find_pii(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        *map(count_spans_sql, SEED_PATTERNS),
        f"sha2({seeds_sql}, 256) AS base_sha256",
        f"{format_spans_sql('pii')} AS spans",
        count_spans_sql(LEARNED_KIND),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate blocks from each text and list them as `first_line:last_line:source_id`."""
    block_sql = "concat_ws(':', b.first_line, b.last_line, b.source_id)"
    return remove_duplicate_lines(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_blocks, 0L, (n, b) -> n + b.last_line - b.first_line + 1) AS n_removed",
        f"array_join(transform(removed_blocks, b -> {block_sql}), ',') AS removed_blocks",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token IDs."""
    return pack_pieces(
        checksummed_pieces(read_corpus_table(spark, data_dir)).drop("ids")
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Chunk documents using the word vocabulary and add an `ids_crc32` checksum to each chunk."""
    chunks = chunk_documents(
        docs, tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT, by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose ID is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language's calibrated cutoffs."""
    labels = read_corpus_table(spark, data_dir, "labels")
    results = evaluate_quality(read_corpus_table(spark, data_dir), labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules", "certified"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, using profiles trained with a 20% holdout."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = in_holdout(folds=5)
    predictions = identify_languages(
        repartition_if_small(docs), learn_languages(docs.filter(~is_holdout))
    )
    span_sql = "concat_ws(':', s.lang, s.start, s.end)"
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        expr(f"array_join(transform(language.spans, s -> {span_sql}), ',') AS spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a 10% holdout."""
    return score_documents(read_corpus_table(spark, data_dir), ~in_holdout(folds=10))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 90% Jaccard threshold on three-word shingles."""
    return similar_groups(read_corpus_table(spark, data_dir), width=3, percent=90)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir)
    folder = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, folder, tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT, by_word=True
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distances to same-language sources and top 50 overrepresented terms."""
    return audit_sources(read_corpus_table(spark, data_dir))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
used AS (
    SELECT row, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (
    SELECT lang, term, count(*) AS lang_count FROM used
    GROUP BY ALL HAVING count(DISTINCT row) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, lang_count::HUGEINT AS lang_count, count(row)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term) GROUP BY ALL),
shares AS (
    SELECT lang, source, term, n, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
           1 + 1000000000 * (lang_count + 5) // sum(lang_count + 5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50"""


def repair_digests(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each conversation's fault counts, repair cost, audit trail and repaired text digest.

    A `conv_id` in `expected` with no turns is reported as an empty conversation. Hashing is
    sequential, so the sections of a long conversation are streamed in order through a single task.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    sections = repair_conversations(turns).withColumn("text", array_join(lines, "\n"))
    counts_ddl = ", ".join(f"{name} BIGINT" for name in REPAIR_COUNTS)
    split_sections = sections.filter("NOT whole").drop("turns").repartition("conv_id")
    multi_section = map_rows(
        split_sections.sortWithinPartitions("conv_id", "section"),
        _merge_sections,
        f"conv_id BIGINT, {counts_ddl}, audit STRING, repaired_sha256 STRING",
    )
    single_section = sections.filter("whole").withColumn(
        "repaired_sha256", sha2("text", 256)
    )
    reports = single_section.select(multi_section.columns).unionByName(multi_section)
    join_key = struct("conv_id").alias("chat")
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        reports.select(join_key, *reports.columns[1:])
        .join(expected.select(join_key).distinct(), "chat", "full")
        .select("chat.conv_id", *reports.columns[1:])
        .fillna(dict.fromkeys(REPAIR_COUNTS, 0) | defaults)
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and training targets parsed from the windows.

    Hashing is sequential, so a conversation's windows are streamed in order through a single task.
    """
    schema = (
        "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT,"
        " loss_sha256 STRING, formatted_chars BIGINT, n_windows BIGINT"
    )
    windows = format_chats(turns, tokenizer_file(BYTE_VOCABULARY))
    split_windows = windows.filter("NOT whole").repartition("conv_id")
    sorted_windows = split_windows.sortWithinPartitions("conv_id", "position", "part")
    return map_rows(
        windows.filter("whole").unionByName(sorted_windows), _digest_windows, schema
    )


def in_holdout(folds: int) -> Column:
    """Return a predicate selecting one of `folds` folds by `doc_id` checksum; false for null IDs."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def _merge_sections(sections: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_sections in groupby(sections, itemgetter("conv_id")):
        totals = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for section in conv_sections:
            totals.update({name: section[name] for name in REPAIR_COUNTS})
            audits.append(section["audit"])
            if section["text"]:
                digest.update(separator + section["text"].encode())
                separator = b"\n"
        summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield {"conv_id": conv_id, **totals, **summary}


def _digest_windows(windows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_windows in groupby(windows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = Counter(loss_chars=0)
        for window in conv_windows:
            for role, content in parse_window(window["text"])[window["n_repeated"] :]:
                if role is not None:
                    turns_hash.update(
                        b"\n" * bool(totals["n_turns"]) + f"{role}\n".encode()
                    )
                    totals["n_turns"] += 1
                turns_hash.update(content.encode())
            for span in window["loss_spans"]:
                target = unescape(window["text"][span["start"] : span["end"]])
                loss_hash.update(target.encode())
                totals["loss_chars"] += len(target)
            totals.update(formatted_chars=len(window["text"]), n_windows=1)
        turns_hash.update(b"\n")
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **totals, **digests}
