"""Topic lists: keep clean labels, and read list-like text without evaluating it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One element of a list written as text: a single- or double-quoted string, or a bare None.
# Runs are possessive: they never backtrack, so long labels and lists don't deepen the stack.
_ITEM = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|None"""


def clean_topic_array(col: Column) -> Column:
    """Non-null, non-empty labels in order, repeats kept; a null list gives ``[]``."""
    kept = F.filter(col, lambda t: t.isNotNull() & (t != F.lit("")))
    return F.coalesce(kept, F.array().cast("array<string>"))


def _unquote(token: Column) -> Column:
    body = F.substring(token, F.lit(2), F.length(token) - 2)
    # A doubled backslash is set aside first, so that what follows it isn't taken for an escape.
    body = F.replace(body, F.lit("\\\\"), F.lit("\x00"))
    for written, meant in (("\\n", "\n"), ("\\t", "\t"), ("\\'", "'"), ('\\"', '"'), ("\x00", "\\")):
        body = F.replace(body, F.lit(written), F.lit(meant))
    return F.when(token == F.lit("None"), F.lit(None).cast("string")).otherwise(body)


def topics_from_text(col: Column) -> Column:
    """List-like text such as ``['etl', "cli", None]`` to a clean label array.

    Text that does not start with ``[`` or is not a well-formed list of quoted
    strings and bare ``None`` gives ``[]``. The text is matched, never evaluated.
    """
    text = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    tokens = F.regexp_extract_all(text, F.lit(f"({_ITEM})"), 1)
    parsed = F.transform(tokens, _unquote)
    # A well-formed list leaves only brackets and single commas once its items are marked.
    shape = F.regexp_replace(F.regexp_replace(text, _ITEM, "\x01"), r"\s+", "")
    rest = F.replace(shape, F.lit("\x01,"), F.lit(""))
    return F.when(rest.isin("[]", "[\x01]"), clean_topic_array(parsed)).otherwise(F.array().cast("array<string>"))


def normalize_topics_column(col: Column, data_type) -> Column:
    """Clean topics whether they arrive as an array or as list-like text."""
    from pyspark.sql.types import ArrayType

    if isinstance(data_type, ArrayType):
        return clean_topic_array(col)
    return topics_from_text(col)
