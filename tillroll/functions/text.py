"""Name normalisation for comparing display names.

Spark has no Unicode normalisation or full case folding, so this one step is
a vectorised pandas UDF over Arrow batches; everything around it stays in
the JVM.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalize_text(name: str | None) -> str | None:
    """NFC composition, trimmed, inner white space collapsed, case-folded."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name)
    text = _SPACES.sub(" ", text.strip())
    return unicodedata.normalize("NFC", text.casefold())


@F.pandas_udf(StringType())
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(normalize_text, na_action="ignore")


def normalize_name(col: Column) -> Column:
    """Column form of :func:`normalize_text`."""
    return _normalize_batch(col)
