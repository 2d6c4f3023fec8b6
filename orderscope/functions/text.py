"""Text helpers: Unicode white space, normal forms and edit neighbourhoods."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from orderscope.session import ship_by_value

ship_by_value(__name__)

# Java regex class for the Unicode White_Space property.
WHITE_SPACE = r"\p{IsWhite_Space}"


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing Unicode White_Space characters."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def padded(c: Column) -> Column:
    """True where the text begins or ends with a White_Space character."""
    return c.rlike(rf"^{WHITE_SPACE}|{WHITE_SPACE}$")


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in normaliser).

    Vectorised over Arrow batches; callers apply it to distinct values
    after aggregation, not to every order row."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def one_deletions(column: str) -> Column:
    """Array of (pos, text) for every way to delete one code point of a
    string column; empty for the empty string."""
    return F.expr(
        f"CASE WHEN char_length({column}) = 0 THEN array() ELSE "
        f"transform(sequence(1, char_length({column})), i -> named_struct("
        f"'pos', i, 'text', concat(substring({column}, 1, i - 1), substring({column}, i + 1)))) END"
    )
