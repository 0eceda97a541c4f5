"""Column expressions built only from ``pyspark.sql.functions`` (JVM-side, codegen-friendly)."""

from tarmac.functions.casts import (
    date_or_null,
    decimal_or_null,
    double_or_null,
    integer_or_null,
    plain_number_or_null,
    strict,
    time_of_day_or_null,
    timestamp_or_null,
)
from tarmac.functions.text import (
    NA_TOKENS,
    concat_label,
    date_key,
    null_tokens,
    rtrim_spaces,
    strip,
)

__all__ = [
    "NA_TOKENS",
    "concat_label",
    "date_key",
    "date_or_null",
    "decimal_or_null",
    "double_or_null",
    "integer_or_null",
    "null_tokens",
    "plain_number_or_null",
    "rtrim_spaces",
    "strict",
    "strip",
    "time_of_day_or_null",
    "timestamp_or_null",
]
