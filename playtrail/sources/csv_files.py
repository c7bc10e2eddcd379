"""CSV exports for spreadsheets, encoded as GB2312 by default.

An export is a folder of part files written in parallel, each with a header row. Characters that
cannot be encoded become ``?``, and empty strings are read back as null. All other values
round-trip, including quotes, line breaks and leading or trailing whitespace.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from playtrail.sources.files import (
    create_file,
    exists,
    is_folder,
    join_path,
    list_names,
    move_files,
)

ENCODING = "GB2312"

# Encodings that Spark 4 supports with its default configuration.
_SPARK_NATIVE_ENCODINGS = {
    "ISO-8859-1",
    "US-ASCII",
    "UTF-8",
    "UTF-16",
    "UTF-16BE",
    "UTF-16LE",
    "UTF-32",
}
_EXPORT_FILE_PATTERN = re.compile(r"_SUCCESS|part-\d+[\w-]*\.csv")

# Multiline CSV files are not splittable across tasks, so cap the file size.
_ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them (RFC 4180) and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame,
    folder: str,
    name: str,
    *,
    overwrite: bool = False,
    header: bool = True,
    encoding: str = ENCODING,
) -> str:
    """Export ``df`` as CSV to ``folder``/``name`` and return the output path.

    Raises ``FileExistsError`` if the path is a file, or a non-empty folder without ``overwrite``.
    When overwriting, the new export is fully staged before it replaces the old one, so a normal
    read returns only the new rows. The old part files are backed up in a ``_replaced-<id>``
    subfolder, which readers skip, so neither a failed run nor a mistyped name causes data loss.
    Unrelated files are left in place. Only a complete export has a ``_SUCCESS`` marker.
    """
    spark = df.sparkSession
    path = join_path(folder, name)
    if not exists(spark, path):
        write_csv(df, path, header=header, encoding=encoding)
        return path
    if not is_folder(spark, path) or (list_names(spark, path) and not overwrite):
        raise FileExistsError(f"{path} is already in use")

    run_id = uuid.uuid4().hex
    staging_path = join_path(path, f"_draft-{run_id}")
    write_csv(df, staging_path, header=header, encoding=encoding)
    move_files(
        spark,
        _list_export_files(spark, path),
        path,
        join_path(path, f"_replaced-{run_id}"),
    )
    move_files(
        spark, reversed(_list_export_files(spark, staging_path)), staging_path, path
    )
    return path


def write_csv(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    header: bool = True,
    encoding: str = ENCODING,
) -> None:
    """Write ``df`` as CSV part files to ``path``, which must not already exist."""
    _allow_encoding(df.sparkSession, encoding)
    (
        df.write.partitionBy(*partition_by)
        .options(
            header=header,
            encoding=encoding,
            maxRecordsPerFile=_ROWS_PER_FILE,
            **_CSV_OPTIONS,
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .csv(path)
    )


def export_header(spark: SparkSession, path: str, column_names: Sequence[str]) -> None:
    """Write a header-only export. Column names are not quoted or escaped."""
    header_line = ",".join(column_names) + _CSV_OPTIONS["lineSep"]
    create_file(spark, join_path(path, "part-00000.csv"), header_line.encode(ENCODING))


def create_export_reader(
    spark: SparkSession, schema: StructType | str, encoding: str = ENCODING
) -> DataFrameReader:
    """Create a reader for CSV exports that fails fast on records that do not match ``schema``."""
    _allow_encoding(spark, encoding)
    options = {
        "header": True,
        "encoding": encoding,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return spark.read.format("csv").schema(schema).options(**options, **_CSV_OPTIONS)


def _list_export_files(spark: SparkSession, path: str) -> list[str]:
    """List the export files in ``path``, with the ``_SUCCESS`` marker first."""
    return list(
        filter(
            _EXPORT_FILE_PATTERN.fullmatch, list_names(spark, path, include_hidden=True)
        )
    )


def _allow_encoding(spark: SparkSession, encoding: str) -> None:
    if encoding.upper() not in _SPARK_NATIVE_ENCODINGS:
        # Reads are lazy, so this setting must remain enabled.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
