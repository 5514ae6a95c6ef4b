"""Text extraction and URL parsing for raw web pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions import regex
from rillway.functions.markup import (
    html_to_text,
    extract_title_html,
    strip_hidden_elements,
)
from rillway.plans.sizing import ensure_parallelism

# Capture groups: scheme, host, path, query and fragment.
COM_OR_ORG_URL_PATTERN = (
    r"(https?)://([^/?#]+[.](?:com|org))(/[^?#]*)([?][^#]*)?(#[^#]*)?"
)
QUERY_KEY_PATTERN = r"[?&]([^?&=]+)="


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract each page's title and plain text. Pages with null HTML are flagged as ``failed`` instead of raising."""
    cleaned_pages = ensure_parallelism(pages).withColumn(
        "html", strip_hidden_elements("html")
    )
    return cleaned_pages.select(
        "page_id",
        "url",
        html_to_text(extract_title_html("html")).alias("title"),
        html_to_text("html").alias("content"),
        F.isnull("html").alias("failed"),
    )


def parse_urls(pages: DataFrame, pattern: str = COM_OR_ORG_URL_PATTERN) -> DataFrame:
    """Parse URLs that match ``pattern`` into their components, and mask the numbers in their paths."""
    scheme, host, path, query = (
        regex.extract_fullmatch_group("url", pattern, group) for group in (1, 2, 3, 4)
    )
    return pages.filter(regex.matches("url", pattern)).select(
        "page_id",
        scheme.alias("scheme"),
        host.alias("host"),
        path.alias("path"),
        regex.split(path, "/").alias("segments"),
        regex.find_all(query, QUERY_KEY_PATTERN, 1).alias("query_keys"),
        regex.replace_first(path, "[0-9]+", "N").alias("first_masked"),
        F.regexp_replace(path, "[0-9]+", "N").alias("all_masked"),
    )
