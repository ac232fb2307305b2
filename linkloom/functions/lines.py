"""Column expressions that parse and serialize the three line formats.

===========  =================================
edge list    ``src<TAB>dst`` or ``src dst``
graph state  ``id rank<TAB>link#link#link``
ranking      ``rank<TAB>id``
===========  =================================

Ids are opaque. Nothing is trimmed, unquoted or normalized, and there is no comment syntax.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    format_string,
    left,
    lit,
    raise_error,
    repeat,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

LINK_SEPARATOR = "#"
# Patterns for a rank (at most two exponent digits) and for full graph-state and ranking lines.
RANK_PATTERN = r"[0-9]++\.[0-9]++(?:E-?[0-9]{1,2})?"
STATE_LINE_PATTERN = rf"\A[^ \t#]++ {RANK_PATTERN}\t[^ \t]*+\z"
RANKING_LINE_PATTERN = rf"\A{RANK_PATTERN}\t[^\t]++\z"
MAX_EXPONENT = 99
# Characters that are not allowed in an id, by output format.
STATE_DELIMITERS = " \t#\r\n"
FIELD_DELIMITERS = "\t\r\n"


def parse_edge_line(line: Column) -> Column:
    """Parse a line's first two fields into a struct of `src` and `dst`.

    The line is split on tabs if it has one, else on single spaces. With neither, `dst` is null.
    """

    def get_first_field(delimiter: str) -> Column:
        return substring_index(line, delimiter, 1)

    def get_second_field(delimiter: str) -> Column:
        return substring_index(substring_index(line, delimiter, 2), delimiter, -1)

    has_tab = line.contains("\t")
    src = when(has_tab, get_first_field("\t")).otherwise(get_first_field(" "))
    dst = when(has_tab, get_second_field("\t")).when(
        line.contains(" "), get_second_field(" ")
    )
    return struct(src.alias("src"), dst.alias("dst"))


def format_edge_line(src: Column, dst: Column) -> Column:
    """Format an edge-list line. An id that would not round-trip fails the job."""
    return concat(_format_field(src), lit("\t"), _format_field(dst))


def format_ranking_line(rank: Column, vertex: Column) -> Column:
    """Format a ranking line. The rank may be numeric or a string."""
    return concat(_format_field(rank), lit("\t"), _format_field(vertex))


def parse_ranking_rank(line: Column) -> Column:
    """Extract the rank from a ranking line as a double."""
    return substring_index(line, "\t", 1).cast("double")


def parse_ranking_id(line: Column) -> Column:
    """Extract the vertex id from a ranking line."""
    return substring_index(line, "\t", -1)


def is_valid_state_id(vertex: Column) -> Column:
    """Check whether an id can be written to a graph-state line."""
    return _is_writable(vertex, STATE_DELIMITERS)


def is_state_line(line: Column) -> Column:
    """Check whether a line matches the graph-state format."""
    return line.rlike(STATE_LINE_PATTERN)


def parse_state_id(line: Column) -> Column:
    """Extract the vertex id from a graph-state line."""
    return substring_index(line, " ", 1)


def parse_state_rank_text(line: Column) -> Column:
    """Extract the raw rank string from a graph-state line."""
    return substring_index(substring_index(line, "\t", 1), " ", -1)


def parse_state_links(line: Column) -> Column:
    """Extract the non-empty links from a graph-state line, preserving order."""
    return array_remove(split(substring_index(line, "\t", -1), LINK_SEPARATOR), "")


def format_links(links: Column) -> Column:
    """Format a link array as the links field of a graph-state line."""
    return array_join(links.cast("array<string>"), LINK_SEPARATOR)


def format_state_line(vertex: Column, rank: Column, links: Column) -> Column:
    """Format a graph-state line from `format_links` output. The tab is kept even with no links."""
    return concat(vertex.cast("string"), lit(" "), format_rank(rank), lit("\t"), links)


def format_rank(rank: Column) -> Column:
    """Format a rank losslessly, zero-padding the mantissa to limit the exponent to two digits."""
    text = rank.cast("string")
    sign = when(rank < 0, "-").otherwise("")
    digits = translate(substring_index(text, "E", 1), "-.", "")
    shift = F.abs(substring_index(text, "E", -1).cast("int")) - MAX_EXPONENT
    padded = concat(digits, repeat(lit("0"), shift))
    large_mantissa = [left(padded, shift + 1), lit("."), substr(padded, shift + 2)]
    small_mantissa = [lit("0."), repeat(lit("0"), shift - 1), digits]
    return (
        when((rank == 0) | ((F.abs(rank) >= 1e-99) & (F.abs(rank) < 1e100)), text)
        .when(F.abs(rank) > 1, concat(sign, *large_mantissa, lit(f"E{MAX_EXPONENT}")))
        .otherwise(concat(sign, *small_mantissa, lit(f"E-{MAX_EXPONENT}")))
    )


def _is_writable(value: Column, delimiters: str) -> Column:
    text = value.cast("string")
    has_delimiter = reduce(or_, (text.contains(delimiter) for delimiter in delimiters))
    return text.isNotNull() & (text != "") & ~has_delimiter


def _format_field(value: Column) -> Column:
    text = value.cast("string")
    message = format_string("'%s' cannot be written as a field of a text line", text)
    return when(_is_writable(value, FIELD_DELIMITERS), text).otherwise(
        raise_error(message)
    )
