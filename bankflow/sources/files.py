"""Feed file readers: headed CSV, JSON Lines and whole-file JSON documents.

Timestamps are read with Spark's ISO-8601 parsing, which accepts ``Z`` or a numeric
offset, with or without a fraction of up to six digits; text without an offset is read in
the session time zone, which the jobs pin to UTC.

Every reader takes a declared schema so nothing is inferred on the hot path. ``mode``
chooses what happens to a malformed record: ``FAILFAST`` (the default for pipelines) stops
the read, ``PERMISSIVE`` returns the record with NULL fields.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of instants in staged and written feed files: ISO-8601 with microseconds and offset.
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ISO_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    mode: str = "FAILFAST",
    multi_line: bool = True,
) -> DataFrame:
    """Read headed CSV into typed columns.

    A quoted field may hold line breaks, so each file is read whole by one task and a large feed needs many files. A feed
    of few, very large files without such breaks is split among tasks with ``multi_line=False``.

    With a schema, the header must name the schema's columns in the same order
    (``enforceSchema=false``), so a reordered or renamed file fails instead of binding by
    position. A quote inside a quoted field is doubled. Without one, types are inferred (an extra pass over the data; identifiers may
    lose leading zeros, so pipelines always pass a schema). Text keeps its spaces, empty
    fields are NULL and ``NaN`` stays NaN.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", mode)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def read_csv_raw(spark: SparkSession, path: str, *, multi_line: bool = True) -> DataFrame:
    """Read headed CSV with every column as text named by the header.

    ``multi_line`` is as in ``read_csv_typed``. Values keep their exact text (leading zeros, number and date forms); an empty field is NULL.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_jsonl(
    spark: SparkSession, path: str, schema: T.StructType, *, mode: str = "FAILFAST"
) -> DataFrame:
    """Read JSON Lines with a declared schema.

    A missing key is NULL, blank lines give no rows and text fields such as card numbers
    and ``mcc`` keep their leading zeros. In ``PERMISSIVE`` mode a broken line comes back
    with all fields NULL; in ``FAILFAST`` mode it fails the read.
    """
    return (
        spark.read.schema(schema)
        .option("mode", mode)
        .option("dateFormat", DATE_FORMAT)
        .json(path)
    )


def _path_part(root: str) -> str:
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else root
    return path.rstrip("/")


def read_json_documents(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    *,
    source_column: str = "source_file",
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read a folder tree of whole-file JSON documents, one nested record per file.

    ``source_column`` holds each file's path relative to ``root``. A document file is
    never split, so parallelism comes from the number of files.
    """
    df = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", mode)
        .option("recursiveFileLookup", True)
        .json(root)
    )
    prefix = _path_part(root)
    relative = F.regexp_extract(
        F.col("_metadata.file_path"), "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/]*)?" + _regex_quote(prefix) + "/(.*)$", 1
    )
    decoded = F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B")))
    return df.select(decoded.alias(source_column), *[F.col(f.name) for f in schema.fields])


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
