"""Plain text and title extraction from HTML, including truncated or badly nested pages."""

import html
import re
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName
from rillway.functions.regex import find

_TAG_NAME_BOUNDARY = r"(?=[\s/>]|\z)"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = rf"<(script|style){_TAG_NAME_BOUNDARY}.*?(?:</\1{_TAG_NAME_BOUNDARY}[^>]*+(?:>|\z)|\z)"
# Try only the first opening tag: if no closing tag follows it, none follows a later one either.
_TITLE = rf"(?is)\A(?>.*?<title{_TAG_NAME_BOUNDARY})[^>]*+>(.*?)</title{_TAG_NAME_BOUNDARY}[^>]*+>"
_TAG = r"<[A-Za-z/!][^>]*+>"
_CHAR_REFERENCE = re.compile(r"&(#[0-9]+;|#[xX][0-9A-Fa-f]+;|[A-Za-z][A-Za-z0-9]*;)")
_MAX_CODE_POINT_DIGITS = 8


def strip_hidden_elements(page: ColumnOrName) -> Column:
    """Remove comments, scripts and styles. Unclosed ones are removed through the end of the page."""
    return F.regexp_replace(page, f"(?is){_COMMENT}|{_SCRIPT_OR_STYLE}", "")


def extract_title_html(page: ColumnOrName) -> Column:
    """Return the inner HTML of the first complete title element, or null if there is none."""
    return find(page, _TITLE, 1)


def html_to_text(markup: ColumnOrName) -> Column:
    """Replace tags with spaces, decode character references once and collapse whitespace."""
    # No tag ends after the last '>'. Excluding that tail avoids scanning to the end of the text for each '<' in it.
    tail = F.substring_index(markup, ">", -1)
    stripped = F.concat(
        F.regexp_replace(F.left(markup, F.length(markup) - F.length(tail)), _TAG, " "),
        tail,
    )
    # Send only text containing a character reference to the pandas UDF; pass null for all other rows.
    has_reference = F.regexp_like(markup, F.lit(_CHAR_REFERENCE.pattern))
    decoded = F.coalesce(
        F.pandas_udf(_decode_references, "string")(F.when(has_reference, stripped)),
        stripped,
    )
    return F.trim(F.regexp_replace(decoded, r"\s+", " "))


def _decode_references(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: _CHAR_REFERENCE.sub(_decode_reference, text), na_action="ignore"
    )


def _decode_reference(found: re.Match) -> str:
    name = found[1]
    if not name.startswith("#"):
        return html5.get(name, found[0])
    if name[1] in "xX":
        return html.unescape(found[0])
    digits = name[1:-1].lstrip("0") or "0"
    return (
        html.unescape(f"&#{digits};")
        if len(digits) <= _MAX_CODE_POINT_DIGITS
        else "\N{REPLACEMENT CHARACTER}"
    )
