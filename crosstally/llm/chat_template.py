"""A chat template that delimits turns and round-trips arbitrary text.

Each turn is ``<turn>role<says>text</turn>`` followed by a newline. If a role or text contains one
of these three control tokens, a backslash is inserted after its ``<``. A token that already has
backslashes there gets one more, which keeps escaping reversible and leaves other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    concat,
    floor,
    instr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from crosstally.support.frames import computed_once

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:turn|says|/turn)>)"
_PAGE_CHARS = 4096


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def turn_prefix(role: Column) -> Column:
    """Return the role header that precedes a turn's escaped text."""
    return concat(lit(OPEN), escape(role), lit(SAYS))


def turn_suffix() -> Column:
    """Return the closing token and newline that follow a turn's escaped text."""
    return lit(f"{CLOSE}\n")


def parse(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, SAYS, 1), OPEN, -1)
        text = substr(turn, instr(turn, SAYS) + len(SAYS))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, f"{CLOSE}\n"), ""), parse_turn)


def with_loss_text(conversations: DataFrame) -> DataFrame:
    """Add ``loss_text``: the ``loss_spans`` substrings of ``text``, unescaped and concatenated."""

    # Indexing by code point scans from the start of the string, so look up spans by page.
    def extract_span(span: Column) -> Column:
        page = floor(span["start"] / _PAGE_CHARS)
        offset = span["start"] % _PAGE_CHARS
        length = span["stop"] - span["start"]
        pages = F.slice("loss_text", page + 1, ceil((offset + length) / _PAGE_CHARS))
        return unescape(substr(array_join(pages, ""), offset + 1, length))

    pages = regexp_extract_all("text", lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    paged = computed_once(conversations.withColumn("loss_text", pages), "loss_text")
    loss_text = array_join(transform("loss_spans", extract_span), "")
    return computed_once(paged.withColumn("loss_text", loss_text), "loss_text")
