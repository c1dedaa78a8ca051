"""Read CSV files from multiple zip archives in parallel."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.operators.columns import nans_to_null
from tidewater.sources.literal import as_schema

_BLOCK_BYTES = 16 << 20


def scan_zip_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the first file, in archive order, of every `.zip` under a folder as UTF-8 CSV with a header.

    Columns are matched by name; empty fields and NaN become null. Zip archives are not splittable, so each is read
    by a single task and is limited to 2 GB compressed. The CSV is decompressed in blocks, never all at once.
    """
    spark_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_first_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = (
            csv.ReadOptions(block_size=_BLOCK_BYTES, use_threads=False),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=arrow_schema,
                include_columns=arrow_schema.names,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        for batch in batches:
            for content in batch.column("content"):
                with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as archive:
                    member = next(
                        (entry for entry in archive.infolist() if not entry.is_dir()),
                        None,
                    )
                    if member and member.file_size:
                        with archive.open(member) as csv_file:
                            yield from csv.open_csv(csv_file, *options)

    archives_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    return nans_to_null(
        archives_df.select("content").mapInArrow(read_first_members, spark_schema)
    )
