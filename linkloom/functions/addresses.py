"""Column expressions for URL parsing, RFC 3986 reference resolution and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from linkloom.functions.values import bind

ASCII_WHITESPACE = "\t\n\f\r "
# Each component keeps its delimiter to distinguish a missing component from an empty one.
URL_COMPONENTS = ("scheme", "authority", "path", "query")
URL_COMPONENTS_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
HTTP_URL_PATTERN = r"^(?i:https?)://(?:[^/?#]*@)?+[^:/?#]"


def is_web_address(address: Column) -> Column:
    """Check for an absolute HTTP(S) URL with a host. The scheme is case-insensitive."""
    return address.rlike(HTTP_URL_PATTERN)


def address_parts(address: Column) -> Column:
    """Parse a URL or relative reference into a `URL_COMPONENTS` struct, dropping the fragment."""
    return struct(
        *(
            regexp_extract(address, URL_COMPONENTS_PATTERN, i).alias(name)
            for i, name in enumerate(URL_COMPONENTS, 1)
        )
    )


def resolve_reference(base: Column, reference: Column) -> Column:
    """Resolve a reference against a parsed base URL and return the resulting components."""

    def resolve(ref: Column) -> Column:
        has_host = (ref.scheme != "") | (ref.authority != "")
        inherits_path = ~has_host & (ref.path == "")
        base_dir = greatest(regexp_extract(base.path, "(?s)^.*/", 0), lit("/"))
        is_absolute = has_host | ref.path.startswith("/")
        path = bind(
            concat(when(is_absolute, "").otherwise(base_dir), ref.path),
            _remove_dot_segments,
        )
        return struct(
            when(ref.scheme != "", ref.scheme).otherwise(base.scheme).alias("scheme"),
            when(has_host, ref.authority).otherwise(base.authority).alias("authority"),
            when(inherits_path, base.path).otherwise(path).alias("path"),
            when(inherits_path & (ref.query == ""), base.query)
            .otherwise(ref.query)
            .alias("query"),
        )

    return bind(bind(btrim(reference, lit(ASCII_WHITESPACE)), address_parts), resolve)


def cleaned(parts: Column) -> Column:
    """Build a normalized URL from its components, or return null if it has no authority.

    Lowercases the scheme and host, defaults the path to `/`, and percent-encodes ASCII whitespace.
    """
    url = concat(
        lower(parts.scheme),
        regexp_extract(parts.authority, "(?s)^.*@", 0),
        lower(substring_index(parts.authority, "@", -1)),
        when(parts.path == "", "/").otherwise(parts.path),
        parts.query,
    )
    for char in ASCII_WHITESPACE:
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return when(parts.authority != "", url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        appended = array_append(acc, segment)
        return (
            when(segment == "..", parent).when(segment == ".", acc).otherwise(appended)
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return when(path.contains("/."), array_join(resolved, "/")).otherwise(path)
