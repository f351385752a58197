"""Column expressions for extracting the host and visible text from raw web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
_BLOCK_ELEMENTS = (
    "p|li|div|br|h[1-6]|ul|ol|nav|title|article|section|aside|main|header|footer|"
    "table|tr|dt|dd|hr|pre|blockquote|form"
)
_LINE_BREAK_PATTERN = (
    rf"(?is)<(?:/?(?:{_BLOCK_ELEMENTS})\b[^<>]*>"
    r"|!--.*?(?:-->|\z)"
    r"|(script|style)\b.*?(?:</\1\s*>|\z))"
)
_OTHER_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*>"
# Common HTML entities. The ampersand must come last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without a leading ``www.``, or null if the URL has no host."""
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), r"^www\.", ""
    )
    return F.nullif(host, F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, comments, scripts, styles and empty lines, leaving one line per block element."""
    text = F.regexp_replace(
        F.regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _OTHER_TAG_PATTERN, ""
    )

    def decode_entities(line: Column) -> Column:
        decoded = line
        for entity, character in _HTML_ENTITIES.items():
            decoded = F.replace(decoded, F.lit(entity), F.lit(character))
        return F.when(line.contains("&"), decoded).otherwise(line)

    return F.array_join(
        F.transform(F.array_remove(F.split(text, "\n"), ""), decode_entities), "\n"
    )
