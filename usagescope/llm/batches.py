"""Arrow batches of whole rows with a bounded amount of text, for operators that work on texts in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text that one Python call handles at once; a single longer text still comes whole.
TEXT_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most `limit` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    yield batch.slice(start)


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `docs` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def add_columns(
    docs: DataFrame,
    text: str,
    added: T.StructType,
    make: Callable[..., list],
    keep_text: bool = False,
    limit: int = TEXT_BYTES,
    beside: str | None = None,
) -> DataFrame:
    """The other columns of `docs`, its text if `keep_text`, and the columns `added`, made from the texts.

    `make` gets the texts (None for null) of a run of rows with at most `limit` bytes and returns one list or array per added
    column. An input column that has the name of an added one is replaced. The column `beside` is dropped; `make` gets its
    values too.
    """
    names = {f.name.lower() for f in added}
    others = [c for c in docs.columns if c not in (text, beside) and c.lower() not in names]
    rows = docs.select(*[docs[f"`{c}`"] for c in others], docs[f"`{text}`"].cast("string").alias(text), *([beside] if beside else []))
    kept = len(others) + keep_text
    schema = T.StructType([*rows.schema.fields[:kept], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(f.dataType) for f in added]
        for batch in batches:
            for part in text_slices(batch, text, limit):
                made = make(*[part.column(c).to_pylist() for c in (text, beside) if c])
                columns = part.columns[:kept] + [pa.array(m, type=t) for m, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
