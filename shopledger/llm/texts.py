"""Run a plain function over every text of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

#: A result batch is handed back to Spark once its texts reach this many characters.
BATCH_CHARS = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_texts(
    docs: DataFrame,
    fields: Sequence[StructField],
    setup: Callable[[], Callable[[str], tuple]],
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns of every row and ``fields`` computed from its text.

    ``setup`` runs once per task and returns the function from one text to the tuple of new
    values. A null text is passed as the empty string. Where a kept column has the name of a
    new field, the new field replaces it; all other columns are left out.
    """
    names = {f.name for f in fields}
    kept = [c for c in dict.fromkeys(keep) if c not in names]
    read = docs.select(*dict.fromkeys([*kept, text]))
    schema = StructType([read.schema[c] for c in kept] + list(fields))
    kinds = [_arrow_type(f) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()

        def made(batch: pa.RecordBatch, start: int, rows: list[tuple]) -> pa.RecordBatch:
            old = [batch.column(batch.schema.get_field_index(c)).slice(start, len(rows)) for c in kept]
            new = [pa.array(list(v), type=k) for v, k in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays(old + new, names=[*kept, *(f.name for f in fields)])

        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            rows, start, chars = [], 0, 0
            for i, value in enumerate(column):
                value = value.as_py() or ""
                rows.append(compute(value))
                chars += len(value)
                if chars >= BATCH_CHARS:
                    yield made(batch, start, rows)
                    rows, start, chars = [], i + 1, 0
            if rows:
                yield made(batch, start, rows)

    return read.mapInArrow(run, schema)


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
