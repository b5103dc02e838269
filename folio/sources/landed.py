"""Landed review export files: CSV and ZIP archives in a binary file listing.

The listing has the columns of Spark's ``binaryFile`` source (``path``,
``modificationTime``, ``length``, ``content``), so it can come from
:func:`read_landing_folder` or from a table of already-landed files.

Files are spread over tasks and tokenised in Python workers, which hand
records on in chunks while they read; every other step -- typing,
validation, quarantine, enrichment -- is Spark SQL.
"""

from __future__ import annotations

import codecs
import csv
import io
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from folio.sources.tables import REVIEW_COLUMNS
from folio.workers import ship_package

# Missing-value tokens of common CSV readers; a field equal to one of them
# (exact, case-sensitive, untrimmed) counts as missing.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("header_fields", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS]
)

# Records and characters collected before a chunk leaves the worker.
CHUNK_RECORDS = 20_000
CHUNK_CHARS = 16_000_000


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """List a landing folder (recursively) as a binary file table."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)


def file_kind(path: Column) -> Column:
    """'csv', 'zip' or null from the file suffix, ignoring case."""
    lower = F.lower(path)
    return F.when(lower.endswith(".csv"), F.lit("csv")).when(lower.endswith(".zip"), F.lit("zip"))


# A carriage return on its own belongs to its field, but the csv module ends
# a record there. It is hidden behind a character that Unicode reserves for
# internal use; that character itself, should it occur, is written as a pair.
_MARK, _ITSELF, _RETURN = "\ufdd0", "\ufdd0\ufdd1", "\ufdd0\ufdd2"


def _hide_returns(lines: Iterable[str]) -> Iterator[str]:
    for line in lines:
        end = "\r\n" if line.endswith("\r\n") else "\n" if line.endswith("\n") else ""
        body = line[:len(line) - len(end)]
        if "\r" in body or _MARK in body:
            line = body.replace(_MARK, _ITSELF).replace("\r", _RETURN) + end
        yield line


def read_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """CSV records from lines that end at line feeds: comma, double quotes
    with doubled quotes inside, quoted line breaks. A record ends at LF or
    CRLF only. Blank lines are not records."""
    for record in csv.reader(_hide_returns(lines), strict=False):
        if record:
            yield [field.replace(_RETURN, "\r").replace(_ITSELF, _MARK) if _MARK in field else field for field in record]


def _open_csv(path: str, kind: str, content: bytes) -> tuple[str | None, Callable[[], IO[bytes]]]:
    """The name inside its archive, if any, and a way to read a file's CSV.
    Raises LookupError for an archive without one."""
    if kind != "zip":
        return None, lambda: io.BytesIO(content)
    archive = zipfile.ZipFile(io.BytesIO(content))
    member = next((m for m in archive.infolist() if m.filename.lower().endswith(".csv")), None)
    if member is None:
        raise LookupError(path)
    return member.filename, lambda: archive.open(member)


def _check_readable(file: IO[bytes]) -> None:
    """Read a file through in blocks; raises if its archive is damaged or its text isn't UTF-8."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    while block := file.read(1 << 20):
        decoder.decode(block)
    decoder.decode(b"", final=True)


def file_rows(path: str, kind: str, content: bytes) -> Iterator[tuple]:
    """Rows of :data:`RAW_SCHEMA` for one file, made while it is read: its
    header as record 0, then its records; or one row with an ``error``."""
    missing = (None,) * len(REVIEW_COLUMNS)
    member = None
    try:
        member, reopen = _open_csv(path, kind, content)
        with reopen() as file:
            _check_readable(file)
    except LookupError:
        yield path, None, None, None, None, "no_csv_member", *missing
        return
    except UnicodeDecodeError:
        yield path, member, None, None, None, "not_utf8", *missing
        return
    except (zipfile.BadZipFile, zlib.error, NotImplementedError, OSError, RuntimeError, EOFError):
        yield path, None, None, None, None, "unreadable_archive", *missing
        return
    with io.TextIOWrapper(reopen(), "utf-8-sig", newline="\n") as lines:
        records = read_records(lines)
        header = next(records, None)
        if header is None:
            yield path, member, None, None, None, "no_header", *missing
            return
        # The first column may be an unnamed index. Of equal names the first counts.
        places = [header.index(name) if name in header else None for name in REVIEW_COLUMNS]
        named = (None if place is None else header[place] for place in places)
        yield path, member, 0, len(header), len(header), None, *named
        for number, record in enumerate(records, 1):
            values = (record[place] if place is not None and place < len(record) else None for place in places)
            yield path, member, number, len(record), len(header), None, *values


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit((1 << 31) - 1)  # no file is larger
    schema = to_arrow_schema(RAW_SCHEMA)
    rows: list[tuple] = []
    chars = 0

    def chunk() -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((),) * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)

    for batch in batches:
        for path, kind, content in zip(batch["path"], batch["kind"], batch["content"]):
            for row in file_rows(path.as_py(), kind.as_py(), content.as_py()):
                rows.append(row)
                chars += sum(map(len, filter(None, row[6:])))
                if len(rows) >= CHUNK_RECORDS or chars >= CHUNK_CHARS:
                    yield chunk()
                    rows, chars = [], 0
    yield chunk()


def raw_records(files: DataFrame, kinds: tuple[str, ...] = ("csv", "zip"),
                min_tasks: int | None = None, headers: bool = False) -> DataFrame:
    """One row per CSV record (fields as raw strings) or per file-level error.
    With ``headers`` each file's header comes as record 0, absent names null.

    ``kinds`` selects plain CSV files and/or ZIP archives by suffix; other
    files are ignored. A listing with fewer partitions than ``min_tasks``
    (default: the default parallelism) is spread round-robin first, so a
    few large files do not end up in one task.
    """
    listing = (files.select("path", file_kind(F.col("path")).alias("kind"), "content")
               .filter(F.col("kind").isin(*kinds)))
    spark = files.sparkSession
    ship_package(spark)
    target = min_tasks or spark.sparkContext.defaultParallelism
    if listing.rdd.getNumPartitions() < target:
        listing = listing.repartition(target)
    records = listing.mapInArrow(_tokenise, RAW_SCHEMA)
    return records if headers else records.filter(F.coalesce("record_no", F.lit(1)) > 0)


def _typed_value(name: str) -> Column:
    raw = F.when(F.col(name) != "", F.col(name))
    if name == "overall":
        return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double")).alias(name)
    if name == "unixReviewTime":
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint")).alias(name)
    return raw.alias(name)


def typed_records(raw: DataFrame, na_tokens: list[str] | None = None) -> DataFrame:
    """Records with review columns typed: empty fields null, ``overall`` a
    decimal number and ``unixReviewTime`` a 64-bit integer, else null.

    With ``na_tokens`` any field equal to one of them is null too.
    """
    cols = []
    for name in REVIEW_COLUMNS:
        c = F.col(name)
        if na_tokens:
            c = F.when(~c.isin(*na_tokens), c)
        cols.append(c.alias(name))
    base = raw.select("source_path", "member_name", "record_no", "n_fields", "header_fields", "error", *cols)
    return base.select("source_path", "member_name", "record_no", "n_fields", "header_fields", "error",
                       *[_typed_value(n) for n in REVIEW_COLUMNS])


def is_well_formed() -> Column:
    """A record whose field count equals its header's."""
    return F.col("error").isNull() & (F.col("n_fields") == F.col("header_fields"))


def quarantine(raw: DataFrame) -> DataFrame:
    """File-level errors and malformed records, with path and reason."""
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("n_fields") > F.col("header_fields"), F.lit("extra_fields"))
              .otherwise(F.lit("missing_fields")))
    return (raw.filter(~is_well_formed())
            .select("source_path", "member_name", "record_no", reason.alias("reason")))


LANDED_COLUMNS = ["source_path", "record_no"] + REVIEW_COLUMNS


def landed_reviews(typed: DataFrame) -> DataFrame:
    """Well-formed records as review rows keyed by file and record number."""
    return typed.filter(is_well_formed()).select(*LANDED_COLUMNS)


def check_files(files: DataFrame) -> DataFrame:
    """One row per file, saying whether it can be processed.

    ``status`` is the first that applies: 'ignored' (neither CSV nor ZIP by
    suffix), 'no_csv' (archive unreadable or without a CSV), 'no_header'
    (nothing to read a header from), 'missing_columns', 'no_records' or
    'ok'. ``missing_columns`` names the review columns its header lacks;
    ``records`` counts well-formed ones, ``unrated`` and ``without_text``
    those lacking a valid rating or a text, ``malformed`` the quarantined.
    """
    rows = raw_records(files, headers=True)
    header = F.col("record_no") == 0
    good = is_well_formed() & ~header
    absent = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in REVIEW_COLUMNS)))
    per_file = rows.groupBy("source_path").agg(
        F.first("error", ignorenulls=True).alias("error"),
        F.first(F.when(header, absent), ignorenulls=True).alias("missing_columns"),
        F.count_if(good).alias("records"),
        F.count_if((F.col("record_no") > 0) & ~is_well_formed()).alias("malformed"),
        F.count_if(good & _typed_value("overall").isNull()).alias("unrated"),
        F.count_if(good & _typed_value("reviewText").isNull()).alias("without_text"))
    status = (F.when(file_kind(F.col("source_path")).isNull(), "ignored")
              .when(F.col("error").isin("no_csv_member", "unreadable_archive"), "no_csv")
              .when(F.col("error").isNotNull(), "no_header")
              .when(F.size("missing_columns") > 0, "missing_columns")
              .when(F.col("records") == 0, "no_records").otherwise("ok"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("records", "malformed", "unrated", "without_text")]
    return (files.select(F.col("path").alias("source_path")).join(per_file, "source_path", "left")
            .select("source_path", status.alias("status"), "missing_columns", *counts))
