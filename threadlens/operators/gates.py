"""Data quality check shared by all strict modes."""

import reprlib

from pyspark.sql import DataFrame

from threadlens.errors import DataQualityError


def require_no_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with an example row if ``invalid_df`` is not empty.

    This runs as a separate job because ``raise_error`` inside a query plan may be pruned or
    pushed down onto rows that a later join would have dropped.
    """
    example = invalid_df.first()
    if example is not None:
        fields = (
            f"{name}={reprlib.repr(value)}" for name, value in example.asDict().items()
        )
        raise DataQualityError(f"{message}: {', '.join(fields)}")
