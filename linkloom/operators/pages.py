"""Extraction of URL-to-URL edges from crawled pages (`page_id`, `url`, `html`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from linkloom.functions.addresses import (
    address_parts,
    cleaned,
    is_web_address,
    resolve_reference,
)
from linkloom.functions.markup import extract_hrefs, extract_link_tags
from linkloom.functions.values import bind
from linkloom.sources.text import ValidationSplit


def split_valid_pages(pages: DataFrame) -> ValidationSplit:
    """Split pages into valid rows with a web URL and HTML, and rejected rows with a `problem`."""
    has_web_url = coalesce(is_web_address(col("url")), lit(False))
    rejection_reason = when(~has_web_url, "no_web_address").when(
        isnull("html"), "no_html"
    )
    rejected = pages.filter(rejection_reason.isNotNull()).withColumn(
        "problem", rejection_reason
    )
    return ValidationSplit(pages.filter(rejection_reason.isNull()), rejected)


def extract_links(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `src` and `dst` for every link from a validated page to a web URL.

    Links are the `href` values of `<a>` elements, resolved against the page's first `<base>` or,
    if there is none, its `url`. Both URLs are normalized for use as vertex ids. Duplicates and
    self-loops are preserved. The pages are scanned once and never shuffled.
    """
    url, tags = col("url"), col("tags")
    parsed_page = struct(
        address_parts(url).alias("url"), extract_link_tags(col("html")).alias("tags")
    )
    base_href = coalesce(get(extract_hrefs(tags, "base"), 0), lit(""))
    target_url = bind(resolve_reference(col("base"), col("href")), cleaned)
    # Wrap expressions in generators so they are evaluated once, not inlined into every filter.
    return (
        pages.select("page_id", inline(array(parsed_page)))
        .withColumns({"src": cleaned(url), "base": resolve_reference(url, base_href)})
        .select(
            "page_id", "src", "base", explode(extract_hrefs(tags, "a")).alias("href")
        )
        .select(
            "page_id",
            "src",
            explode(F.filter(array(target_url), is_web_address)).alias("dst"),
        )
    )
