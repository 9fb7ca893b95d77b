"""Text keys for comparing spellings."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: str | None) -> str | None:
    """The spelling key of one text (NFKD, accents dropped, case-folded, blanks collapsed)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


def _keys(values: pd.Series) -> pd.Series:
    return values.map(text_key)


def spelling_key(col: Column) -> Column:
    """Case-, blank-, accent- and Unicode-form-insensitive key of a text.

    Arrow-batched; apply it to distinct values, not to every row.  The UDF
    is made on call, so importing this module needs no session (workers
    import it to run the function).
    """
    return F.pandas_udf(_keys, "string")(col)


# Unicode's white space, for a character class in Python's and Java's patterns.
WHITE_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
_BLANKS = re.compile(f"[{WHITE_SPACE}]+")


def tidy_text(text: str) -> str:
    """Without outer white space, each inner run of it one blank, in composed form."""
    return unicodedata.normalize("NFC", _BLANKS.sub(" ", text).strip(" "))


def unaccented(text: str) -> str:
    """Lower case without nonspacing marks."""
    return "".join(ch for ch in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(ch) != "Mn")


def trimmed(col: Column) -> Column:
    """The text without outer white space."""
    return F.regexp_replace(col, f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\\z", "")


def tidy_and_key(col: Column) -> Column:
    """A struct of ``tidy_text`` and its ``unaccented`` key; apply it to distinct values."""
    def both(values: pd.Series) -> pd.DataFrame:
        tidy = values.map(tidy_text)
        return pd.DataFrame({"tidy": tidy, "key": tidy.map(unaccented)})

    return F.pandas_udf(both, "tidy string, key string")(col)
