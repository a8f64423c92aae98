"""Word splitting on UTF-8 bytes and the per-value Arrow function the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rows turned into Python values at a time.
SLICE = 256
#: Documents are large rows: a session that reads them hands Python fewer at a time than Spark's 10,000.
BATCH_ROWS = 1_000

# Bytes of ASCII letters, digits and of every non-ASCII character stay; A-Z become a-z; the rest is a space.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(raw: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; none for null."""
    return raw.lower().split() if raw else []  # both bytes methods touch ASCII only


def terms(raw: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    return raw.translate(_TERM_BYTES).split() if raw else []


def utf8(text: Column | str) -> Column:
    """The text's bytes, so that Python neither decodes nor fails on odd characters."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def per_value(make: Callable[[], Callable[..., Any]], arrow_type: pa.DataType, spark_type: str, once: bool = False) -> Callable[..., Column]:
    """A column function that calls ``make()`` once per task and the function it returns on each row's values.

    ``once`` keeps Spark from calling it again for each filter on the result.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        call = make()
        for columns in batches:
            columns = columns if isinstance(columns, tuple) else (columns,)  # a lone column comes bare
            yield pa.concat_arrays([
                pa.array([call(*row) for row in zip(*(c.slice(at, SLICE).to_pylist() for c in columns))], type=arrow_type)
                for at in range(0, max(1, len(columns[0])), SLICE)
            ])

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    column = F.arrow_udf(run, spark_type)
    return column.asNondeterministic() if once else column
