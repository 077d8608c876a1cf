"""Text helpers that Spark SQL lacks, as Arrow-batched pandas UDFs."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_text(value: str | None) -> str | None:
    """NFC composition, trimming, one space per white-space run, then lower case."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


@pandas_udf(StringType())
def normalize_keyword(values: pd.Series) -> pd.Series:
    """Vectorised ``normalize_text`` over an Arrow batch (Spark has no Unicode normalization)."""
    return values.map(normalize_text, na_action="ignore")


# Ship this module's functions with the task by value, so Python workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
