"""Reading SAS data files (SAS7BDAT or XPORT) as a Spark table, one task per file.

SAS files are not splittable, so the unit of parallelism is the file: the
Python data source below plans one input partition per file, and each task
streams its file in chunks with ``pandas.read_sas`` and hands Spark Arrow
record batches.  Missing numbers arrive as NULL, never NaN; SAS keeps no
NULL for text, so a blank text value reads as NULL.  Only the declared
columns are returned, in declared order; extra columns of a file (June's
six extras, for example) are dropped, and a declared column the file lacks
reads as NULL.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT_NAME = "tern_sas"
#: Rows that a task decodes at once. Larger chunks scatter a worker's memory, which then grows with the length of its files.
DEFAULT_CHUNK_ROWS = 10_000

# Tasks unpickle the reader by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SasFilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class SasDataSource(DataSource):
    """``spark.read.format('tern_sas').option('paths', json_list).schema(s).load()``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self):
        raise ValueError("the SAS source needs a declared schema")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SasReader(schema, self.options)


class SasReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.paths = json.loads(options["paths"])
        self.source_column = options.get("source_column") or None
        self.chunk_rows = int(options.get("chunk_rows", DEFAULT_CHUNK_ROWS))
        self.encoding = options.get("encoding", "utf-8")

    def partitions(self) -> Sequence[InputPartition]:
        return [SasFilePartition(p) for p in self.paths]

    def read(self, partition: SasFilePartition) -> Iterator:
        path = _local_path(partition.path)
        fmt = "xport" if path.lower().endswith((".xpt", ".xport")) else "sas7bdat"
        name = path.rsplit("/", 1)[-1]
        arrow_schema = pa.schema([
            pa.field(f.name, pa.string() if isinstance(f.dataType, T.StringType) else pa.float64())
            for f in self.schema.fields
        ])

        def as_batch(chunk: pd.DataFrame) -> pa.RecordBatch:
            chunk.columns = [str(c) for c in chunk.columns]
            lowered = {c.lower(): c for c in chunk.columns}
            arrays = []
            for field in arrow_schema:
                if field.name == self.source_column:
                    arrays.append(pa.array([name] * len(chunk), pa.string()))
                    continue
                src = lowered.get(field.name.lower())
                if src is None:
                    arrays.append(pa.nulls(len(chunk), field.type))
                elif pa.types.is_string(field.type):
                    arrays.append(_texts(chunk[src]))
                else:
                    values = pd.to_numeric(chunk[src], errors="raise").to_numpy(dtype="float64")
                    arrays.append(pa.array(values, type=pa.float64(), from_pandas=True))
            return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        with pd.read_sas(path, format=fmt, chunksize=self.chunk_rows, encoding=self.encoding) as chunks:
            chunks.convert_dates = False  # dates stay the day counts that the file stores
            yield from map(as_batch, chunks)  # each chunk goes before the next is read


def _local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other URLs are handed to pandas as they are."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _texts(column: pd.Series) -> pa.Array:
    """A column as text; blank values are NULL."""
    values = pa.array(column, from_pandas=True).cast(pa.string())
    return pc.if_else(pc.equal(pc.utf8_trim_whitespace(values), ""), pa.scalar(None, pa.string()), values)


def read_sas(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    source_column: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """SAS files as one table with the declared ``schema``, read in parallel across files.

    ``source_column``, when given, is added after the declared columns and
    names the file each row came from.
    """
    spark.dataSource.register(SasDataSource)
    full = T.StructType(list(schema.fields) + ([T.StructField(source_column, T.StringType())] if source_column else []))
    return (
        spark.read.format(FORMAT_NAME)
        .schema(full)
        .option("paths", json.dumps(list(paths)))
        .option("source_column", source_column or "")
        .option("chunk_rows", str(chunk_rows))
        .load()
    )
