"""Detect and redact PII using only built-in Spark functions.

Fixed regexes match emails, IP addresses, card numbers and phone numbers, which serve as seeds. The
surrounding words become context patterns, and confidence is propagated iteratively between contexts
and the values they contain, as in Snowball (Agichtein and Gravano, 2000). A context that mostly
occurs with one kind of seed can then detect identifiers in formats that no fixed regex covers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from linkloom.llm.corpus import (
    join_document_column,
    document_key,
    repartition_if_small,
    unused_name,
)
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
SEED_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"
# Candidate identifiers: an address with a spelled-out "at", or a token containing a digit or an
# at sign, plus any digit groups that follow it.
CANDIDATE_PATTERN = (
    r"(?<![\w@.+-])(?:[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|(?:\([0-9]++\) ?)?(?=[A-Za-z_.+-]*+[0-9@])[\w@.+-]*\w"
    r"(?:(?<=[0-9]) [0-9]{2,}+(?:[.-][0-9]++)*+)*+)"
)
KINDS = [*SEED_PATTERNS, LEARNED_KIND]
CONTEXT_CHARS = 64
# Smoothing prior: each context is scored as if it also occurred with this many non-PII values.
PRIOR_MISSES = 2


def find_pii(docs: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Add a `pii` column with the `kind`, `start`, `end` and `confidence` of each PII span.

    The full text is scanned. Offsets are in code points and end-exclusive. Spans are ordered by
    `KINDS`, then by start. Seeds have confidence 1, and seeds of different kinds may overlap. A
    learned `identifier` never overlaps a seed, and is flagged wherever its value occurs.

    All rows and other columns are preserved. Null or empty text has no spans. IDs may be null or
    duplicated, and duplicate rows or sentences do not increase confidence. An existing `pii` column
    is overwritten, and empty input produces empty output.
    """
    span = struct("kind", "start", "end", "confidence").alias("span")
    sortable_span = struct(array_position(lit(KINDS), col("kind")), "start", span)
    sorted_spans = sort_array(collect_list(sortable_span))["span"].alias("pii")
    with_pii = join_document_column(
        docs,
        _detect_pii_spans(docs, min_confidence).groupBy("document").agg(sorted_spans),
        "pii",
    )
    return with_pii.withColumn("pii", coalesce("pii", array()))


def redact_pii(docs: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Replace the spans that `find_pii` detects in `text` with tags such as `[EMAIL]`.

    Overlapping spans are merged under the first span's tag. All other characters, columns and rows
    are unchanged, including null text.
    """
    cuts_col = unused_name(docs, "cuts")
    chars_col = unused_name(docs, "letters")
    with_cuts = join_document_column(
        docs,
        _cuts(_detect_pii_spans(docs, min_confidence)).toDF("document", cuts_col),
        cuts_col,
    )
    # Slice a character array so that the cost does not grow with the offset into a long text.
    with_chars = with_cuts.withColumn(
        chars_col, when(isnotnull(cuts_col), split("text", ""))
    )
    segments = transform(
        col(cuts_col)["kept"],
        lambda seg: concat_ws(
            "", F.slice(chars_col, seg.start + 1, seg.length), seg.tag
        ),
    )
    tail = F.slice(chars_col, col(cuts_col)["rest"] + 1, size(chars_col))
    redacted = when(isnull(cuts_col), col("text")).otherwise(
        concat_ws("", segments, tail)
    )
    return with_chars.withColumn("text", redacted).drop(cuts_col, chars_col)


def _cuts(spans: DataFrame) -> DataFrame:
    """Return the segment to keep before each tag and the trailing text's offset, per `document`."""
    span_window = Window.partitionBy("document").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_sql = """if(start >= reached, struct(
        reached AS start, start - reached AS length, '[' || upper(kind) || ']' AS tag), NULL)"""
    return (
        spans.withColumn("reached", coalesce(prev_max_end, lit(0)))
        .groupBy("document")
        .agg(
            expr(
                f"struct(sort_array(collect_list({segment_sql})) AS kept, max(end) AS rest)"
            )
        )
    )


@keeps_only_result
def _detect_pii_spans(docs: DataFrame, min_confidence: float) -> DataFrame:
    mentions = save(_extract_mentions(docs))
    value_scores = _bootstrap(mentions, min_confidence).select("value", "confidence")
    seeds = mentions.filter(col("kind") != LEARNED_KIND).withColumn(
        "confidence", lit(1.0)
    )
    learned = lookup(
        mentions.filter(col("kind") == LEARNED_KIND), value_scores, "value"
    )
    return seeds.unionByName(learned).select(
        "document", "kind", "start", "end", "confidence"
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return valid seeds and candidates that overlap no seed, with hashed `value` and `contexts`."""
    match_window = Window.partitionBy("document", "kind").orderBy("number")
    valid_matches = (
        _extract_matches(docs)
        .distinct()
        .repartition("document")
        .withColumn(
            "end",
            F.sum(col("skipped") + length("value")).over(match_window).cast("int"),
        )
        .withColumn("start", col("end") - length("value"))
        .filter(_is_valid_match())
    )
    is_seed = col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy("document")
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        valid_matches.withColumn("overlaps", overlaps)
        .filter(is_seed | ~col("overlaps"))
        .select(
            "document",
            "kind",
            "start",
            "end",
            _context_patterns(),
            xxhash64("value").alias("value"),
        )
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return matches by `kind` and `number`; `skipped` counts characters since the previous match."""
    match_structs = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("found"),
            split("text", pattern).alias("gaps"),
        )
        for kind, pattern in {**SEED_PATTERNS, LEARNED_KIND: CANDIDATE_PATTERN}.items()
    ]
    explode_sql = f"""posexplode(transform(found, (value, n) -> struct(
        value, length(gaps[n]) AS skipped, right(gaps[n], {CONTEXT_CHARS}) AS before,
        left(gaps[n + 1], {CONTEXT_CHARS}) AS after))) AS (number, match)"""
    return (
        repartition_if_small(
            docs.select("doc_id", "text").filter(col("text").rlike(r"[0-9@]|at[\])]"))
        )
        .select(document_key().alias("document"), inline(array(*match_structs)))
        .selectExpr("document", "kind", explode_sql)
        .select("document", "kind", "number", "match.*")
    )


def _is_valid_match() -> Column:
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    is_identifier_like = (length(digits) >= 4) | value.rlike(r"@|at[\])]")
    return (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == LEARNED_KIND, (length(value) >= 6) & is_identifier_like)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _context_patterns() -> Column:
    """Build context patterns, e.g. `call _` or `to _ today`, from adjacent words on the same line."""
    word, sep = r"(\p{L}++)", r"[^\p{L}\p{N}\n]*+"

    def extract_word(column: str, pattern: str, group: int) -> Column:
        return nullif(lower(regexp_extract(column, pattern, group)), lit(""))

    far_left, left = (
        extract_word("before", rf"(?:{word}{sep})?{word}{sep}\z", n) for n in (1, 2)
    )
    right, far_right = (
        extract_word("after", rf"\A{sep}{word}(?:{sep}{word})?", n) for n in (1, 2)
    )
    return array_compact(
        array(
            concat(left, lit(" _")),
            concat(far_left, lit(" "), left, lit(" _")),
            concat(left, lit(" _ "), right),
            concat(lit("_ "), right, lit(" "), far_right),
        )
    ).alias("contexts")


def _bootstrap(mentions: DataFrame, min_confidence: float) -> DataFrame:
    """Return the `value`, seed `kind` and `confidence` of seeds and values learned from contexts.

    A context's confidence for a kind is the total confidence of its values of that kind, divided by
    its smoothed distinct value count. A value inherits the confidence of its best accepted context
    and is excluded from that context's support. Iteration stops when no new values are found.
    """
    edges = save(
        mentions.select(explode("contexts").alias("context"), "value").distinct()
    )
    context_sizes = edges.groupBy("context").agg(
        (count("*") + PRIOR_MISSES).alias("size")
    )
    eligible_contexts = context_sizes.filter(
        1 - PRIOR_MISSES / col("size") >= min_confidence
    )
    graph = save(lookup(edges, eligible_contexts, "context"))
    known_values = save(
        mentions.filter(col("kind") != LEARNED_KIND)
        .groupBy("value")
        .agg(
            F.min("kind").alias("kind"),
            lit(1.0).alias("confidence"),
            lit("").alias("via"),
        )
    )
    previous_count = 0
    current_count = known_values.count()
    while current_count > previous_count:
        # Sum as decimals so that the result does not depend on row order.
        support = F.sum(col("confidence").cast("decimal(10,9)")).cast("double")
        accepted_contexts = (
            lookup(graph, known_values, "value")
            .filter("context != via")
            .groupBy("context", "size", "kind")
            .agg((support / col("size")).alias("confidence"))
            .filter(col("confidence") >= min_confidence)
        )
        candidates = lookup(
            graph.drop("size"), accepted_contexts.drop("size"), "context"
        )
        known_values = save(
            known_values.unionByName(candidates.withColumnRenamed("context", "via"))
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind", "via")).alias("best"))
            .select("value", "best.*")
        )
        previous_count = current_count
        current_count = known_values.count()
    return known_values
