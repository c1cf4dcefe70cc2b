"""Column expressions for parsing URLs and HTML. Each runs in linear time on any input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.llm.text import ascii_lower, empty_string_if_null

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
_BLOCK_TAG_PATTERN = r"(?i)</?(?:p|br|div|li|tr|h[1-6])\b[^<>]*+>"
_TAG_PATTERN = r"<[!/A-Za-z][^<>]*+>"

# Entities used to escape HTML syntax. The ampersand must be decoded last.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(empty_string_if_null(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(empty_string_if_null(url), _URL_PATTERN, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string, from the ``?`` after the path up to ``#``; empty if absent."""
    return F.regexp_extract(empty_string_if_null(url), _URL_PATTERN, 3)


def host_suffix(host: Column | str, n_labels: int) -> Column:
    """Return the last ``n_labels`` labels of a hostname, without port or trailing dot; null if it has no dot."""
    hostname = F.regexp_replace(host, r"\.?(:[0-9]*+)?\z", "")
    return F.when(hostname.contains("."), F.substring_index(hostname, ".", -n_labels))


def top_level_folder(path: Column | str) -> Column:
    """Return the first folder, e.g. ``/news/`` for ``/news/2020/a.html``; ``/`` if there is none, null for null."""
    return F.concat(F.lit("/"), F.regexp_extract(path, r"^/([^/]++/)", 1))


def declared_language(html: Column | str) -> Column:
    """Extract the ``lang`` attribute of the ``html`` element; null if absent."""
    tag = F.regexp_extract(html, r"(?i)<html\b[^<>]*+", 0)
    return F.nullif(
        F.regexp_extract(tag, r"""(?i)[\s:]lang\s*+=\s*+["']?([a-z_-]+)""", 1),
        F.lit(""),
    )


def visible_text(html: Column | str) -> Column:
    """Extract a page's text, one block element per line, stripping tags, scripts, navigation and footer."""
    text = F.regexp_replace(
        F.regexp_replace(html, _NON_CONTENT_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
    )
    text = F.regexp_replace(text, _TAG_PATTERN, "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
