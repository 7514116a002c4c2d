"""Column expressions for funding-source labels such as ``"001 - TESOURO"``."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Separator between the code and the name of a funding-source label.
LABEL_SEPARATOR = " - "
# The character a decoder puts in place of bytes it cannot read.
REPLACEMENT_CHARACTER = "�"


def split_label(label: Column, separator: str = LABEL_SEPARATOR) -> tuple[Column, Column]:
    """Split at the first separator into (code, name), neither trimmed.

    Names may contain the separator themselves, so only the first occurrence
    splits. Without a separator the code is the whole label and the name
    null; a null label gives two nulls. The separator is found as plain text
    (no regular expression), which keeps the split a cheap string scan.
    """
    at = F.locate(separator, label)
    found = at > 0
    code = F.when(found, F.substr(label, F.lit(1), at - 1)).otherwise(label)
    name = F.when(found, F.substr(label, at + len(separator)))
    return code, name


def has_replacement_character(text: Column) -> Column:
    """True when the text holds U+FFFD, the mark of a wrong charset; null stays null."""
    return F.instr(text, REPLACEMENT_CHARACTER) > 0


def fold_text(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, upper-case and squeeze white space."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.upper().split())


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text`.

    Spark has no Unicode decomposition function, so this is the one Python
    step; callers apply it to distinct names only, never to ledger lines.
    """
    return names.map(fold_text, na_action="ignore")
