"""The landing area: trip CSV files under a root folder, found by a path prefix.

Files are listed through Hadoop's file system, which leaves none out. Their
lines are read by one text scan, whatever their layouts. Each file's first line
names its columns; every other line is split into cells, and cells go to
fields by those names. Reordered columns, extra columns and a byte-order mark
therefore never shift a value into the wrong field.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import TRIP_FIELDS
from farebox.streaming import storage

# Some steps run in Python tasks; shipping this module's functions by value
# lets executors run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_PREFIX = "tripdata/yellow/"
CORRUPT = "_corrupt_record"
BOM = "﻿"
LINES = "abs_path string, first boolean, line string"

# Headers of more files than this are joined by a shuffle instead of a broadcast.
MOST_BROADCAST_FILES = 200_000

# A quoted part, doubled quotes included; possessive so long cells cannot blow the stack.
QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
# A cell and the comma before it. Only a quote at its start makes a quoted cell.
CELL = rf",({QUOTED}[^,]*+|[^,]*+)"


def _start_folder(spark: SparkSession, root: str, prefix: str) -> tuple[str, str]:
    """The qualified root, and the deepest folder below it that holds all files of ``prefix``."""
    root_uri = storage.qualified(spark, root).rstrip("/")
    folder = prefix.rsplit("/", 1)[0] if "/" in prefix else ""
    return root_uri, f"{root_uri}/{folder}" if folder else root_uri


def relative_path(abs_path: Column, root_uri: str) -> Column:
    """The part of a qualified file path after ``root_uri/``."""
    return F.substring(abs_path, len(root_uri) + 2, 1 << 30)


def scanned_path() -> Column:
    """The path of a scanned row's file as file systems write it; Spark reports it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _as_pattern(path: str) -> str:
    """A path that Spark's readers, which take patterns, read as this very path."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _files(spark: SparkSession, root: str, prefix: str) -> list[tuple[str, int]]:
    root_uri, start = _start_folder(spark, root, prefix)
    return [(path, size) for path, size in storage.files_below(spark, start) if path.startswith(f"{root_uri}/{prefix}")]


def list_files(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every file under ``root`` whose relative path starts with ``prefix``, at any depth.

    Columns: ``path`` (relative, ``/``-separated) and ``length`` (bytes).
    Matching is case-sensitive; a prefix not ending in ``/`` also matches names
    that merely begin with it. Only the folder named by the prefix is listed,
    and file contents are never read.
    """
    root_uri, _ = _start_folder(spark, root, prefix)
    rows = [(path[len(root_uri) + 1 :], size) for path, size in _files(spark, root, prefix)]
    return spark.createDataFrame(rows, "path string, length bigint")


def _mark_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell which rows are the first line of their file: a scan task reads a file's lines in order."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        paths = batch["abs_path"]
        changed = pc.not_equal(paths, pa.concat_arrays([pa.array([last], paths.type), paths[:-1]])).fill_null(True)
        last = paths[-1].as_py()
        first = pc.and_(changed, pc.equal(batch["block_start"], 0))
        yield pa.RecordBatch.from_arrays([paths, first, batch["line"]], ["abs_path", "first", "line"])


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.fs as pafs

    for batch in batches:
        for path in batch["abs_path"].to_pylist():
            scheme, _, rest = path.partition(":")
            try:
                fs, inner = pafs.FileSystem.from_uri(f"{scheme}://{quote(rest.removeprefix('//'))}")
                stream = fs.open_input_stream(inner)
            except (pa.ArrowInvalid, OSError) as error:
                raise RuntimeError(f"Spark's readers leave out {path} for its name, and it cannot be opened directly") from error
            first, rest = True, b""
            with stream:
                while True:
                    chunk = stream.read(8 << 20)
                    *lines, rest = (rest + chunk).split(b"\n")
                    if not chunk and rest:
                        lines = [rest]
                    if lines:
                        firsts = [first] + [False] * (len(lines) - 1)
                        text = [line.decode("utf-8", "replace") for line in lines]
                        yield pa.RecordBatch.from_pydict({"abs_path": [path] * len(lines), "first": firsts, "line": text})
                        first = False
                    if not chunk:
                        break


def read_lines(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> tuple[DataFrame, int]:
    """``abs_path, first, line`` of all files under ``prefix``, and the number of files.

    ``first`` marks each file's first line. A trailing ``\\r`` is removed.
    Spark's readers leave out names starting with ``_`` or ``.``; those files
    are read by tasks of their own, which fail where the storage is unknown to
    them rather than skip a file.
    """
    _, start = _start_folder(spark, root, prefix)
    files = [path for path, _ in _files(spark, root, prefix)]
    if not files:
        return spark.createDataFrame([], LINES), 0
    scan = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(_as_pattern(start))
    seen = {_plain(unquote(path)) for path in scan.inputFiles()}
    root_uri, _ = _start_folder(spark, root, prefix)
    lines = _marked_lines(scan, f"{root_uri}/{prefix}")
    left_out = [(path,) for path in files if _plain(path) not in seen]
    if left_out:
        paths = spark.createDataFrame(left_out, "abs_path string").repartition(len(left_out))
        lines = lines.unionByName(_bare(paths.mapInArrow(_read_lines, LINES)))
    return lines, len(files)


def _bare(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def _marked_lines(scan: DataFrame, start: str = "") -> DataFrame:
    """``abs_path, first, line`` of a text scan, for paths that begin with ``start``."""
    lines = scan.select(
        scanned_path().alias("abs_path"), F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line")
    )
    return _bare(lines.where(F.col("abs_path").startswith(start)).mapInArrow(_mark_first, LINES))


def _plain(path: str) -> str:
    """A path with one slash after its scheme where it names no host, as both listings can be compared."""
    return re.sub(r"^(\w+):///", r"\1:/", path)


def new_files(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files under ``prefix`` as a stream: ``abs_path`` of each that is not empty, once, without its contents.

    Spark's file streams leave out names starting with ``_`` or ``.``, the
    usual mark of files still being written.
    """
    root_uri, start = _start_folder(spark, root, prefix)
    listing = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(listing).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_as_pattern(start)).select(F.col("path").alias("abs_path")).where(F.col("abs_path").startswith(f"{root_uri}/{prefix}"))


def rows_of_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """The data lines of the files at some absolute paths, each with its own file's header; columns as in :func:`read_rows`."""
    root_uri, _ = _start_folder(spark, root, "")
    if not paths:
        lines = spark.createDataFrame([], LINES)
    else:
        scan = spark.read.option("lineSep", "\n").text([_as_pattern(path) for path in paths])
        lines = _marked_lines(scan)
    return _data_rows(lines, _headers(lines, len(paths)), root_uri)


def cells_of(line: Column) -> Column:
    """A line's cells by CSV rules: quoted cells lose their quotes, keep commas, and have ``""`` for ``"``."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1))
    bare = lambda cell: F.replace(F.regexp_replace(cell, "^" + QUOTED, "$1"), F.lit('""'), F.lit('"'))
    unquoted = F.transform(raw, lambda cell: F.when(cell.startswith('"'), bare(cell)).otherwise(cell))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.split(line, ",", -1))


def header_names(line: Column) -> Column:
    """A header line's names, without a leading byte-order mark; none if it is blank."""
    line = F.regexp_replace(line, "^" + BOM, "")
    return F.when(line == "", F.array().cast("array<string>")).otherwise(cells_of(line))


def read_rows(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``file_path, names, cells``: one row per data line, with its file's header names.

    ``file_path`` is relative to ``root``. Blank lines are skipped. ``cells``
    has as many entries as the line, ``""`` for an empty one.
    """
    root_uri, _ = _start_folder(spark, root, prefix)
    lines, n_files = read_lines(spark, root, prefix)
    return _data_rows(lines, _headers(lines, n_files), root_uri)


def _headers(lines: DataFrame, n_files: int) -> DataFrame:
    headers = lines.where("first").select("abs_path", header_names(F.col("line")).alias("names"))
    return F.broadcast(headers) if n_files <= MOST_BROADCAST_FILES else headers


def _data_rows(lines: DataFrame, headers: DataFrame, root_uri: str) -> DataFrame:
    rows = lines.where(~F.col("first") & (F.col("line") != "")).join(headers, "abs_path")
    return rows.select(relative_path(F.col("abs_path"), root_uri).alias("file_path"), "names", cells_of(F.col("line")).alias("cells"))


def read_row_stream(
    spark: SparkSession,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    header: tuple[str, ...] = TRIP_FIELDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New CSV files under ``prefix`` as a stream, for files that all carry ``header``; columns as in :func:`read_rows`.

    A stream cannot look ahead at each new file's header, so the layout is
    given; Spark checks every file's header against it and fails the query
    on a file that differs rather than shift its values into wrong fields.
    Spark's file streams leave out names starting with ``_`` or ``.``, the
    usual mark of files still being written.
    """
    root_uri, start = _start_folder(spark, root, prefix)
    fields = [T.StructField(name, T.StringType()) for name in (*header, CORRUPT)]
    reader = spark.readStream.schema(T.StructType(fields)).options(
        header=True, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, enforceSchema=False, recursiveFileLookup=True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    whole = F.array(*[F.coalesce(F.col(f"`{name}`"), F.lit("")) for name in header])
    return (
        reader.csv(_as_pattern(start))
        .select(
            relative_path(scanned_path(), root_uri).alias("file_path"),
            F.array(*map(F.lit, header)).alias("names"),
            # Lines with more or fewer cells than the header come whole as well.
            F.when(F.col(CORRUPT).isNull(), whole).otherwise(cells_of(F.col(CORRUPT))).alias("cells"),
        )
        .where(F.col("file_path").startswith(prefix))
    )


@cache
def _field_columns() -> list[Column]:
    """The trip fields' cells, made once: a stream asks for them in every micro-batch."""
    cell = lambda name: F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1)
    return [F.nullif(cell(f), F.lit("")).alias(f) for f in TRIP_FIELDS]


def trip_fields(rows: DataFrame) -> DataFrame:
    """``file_path`` and the 18 trip fields as text, matched by header name in exact case.

    A field that the header lacks, an empty cell and a cell missing from a
    short row are NULL. Of a repeated name the first cell counts.
    """
    return rows.select("file_path", *_field_columns())


def read_trip_csv(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The trip CSV files under ``prefix``, one row per data line: ``file_path`` and the 18 fields as text."""
    return trip_fields(read_rows(spark, root, prefix))


def read_trip_csv_stream(
    spark: SparkSession,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    header: tuple[str, ...] = TRIP_FIELDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New trip CSV files of one layout as a stream: ``file_path`` and the 18 fields as text."""
    return trip_fields(read_row_stream(spark, root, prefix, header, max_files_per_trigger))


def header_report(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per discovered file: header against the 18 trip fields, and row shapes.

    Columns: ``path``; ``missing_fields`` (trip fields the header lacks, in
    standard order); ``extra_fields`` (other header names, in header order);
    ``reordered`` (the trip fields present are not in standard order);
    ``data_rows`` (non-blank lines after the header); ``short_rows`` and
    ``long_rows`` (data rows with fewer or more cells than the header has
    names). An empty file has no header names and no rows.
    """
    root_uri, _ = _start_folder(spark, root, prefix)
    lines, n_files = read_lines(spark, root, prefix)
    headers = _headers(lines, n_files)
    shapes = _data_rows(lines, headers, root_uri).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.size("cells") < F.size("names")).alias("short_rows"),
        F.count_if(F.size("cells") > F.size("names")).alias("long_rows"),
    )
    headers = headers.select(relative_path(F.col("abs_path"), root_uri).alias("path"), "names")
    trip = F.array(*[F.lit(f) for f in TRIP_FIELDS])
    names = F.coalesce("names", F.array().cast("array<string>"))
    present = F.filter(names, lambda n: F.array_contains(trip, n))
    return (
        list_files(spark, root, prefix)
        .join(headers, "path", "left")
        .join(shapes.withColumnRenamed("file_path", "path"), "path", "left")
        .select(
            "path",
            F.filter(trip, lambda f: ~F.array_contains(names, f)).alias("missing_fields"),
            F.filter(names, lambda n: ~F.array_contains(trip, n)).alias("extra_fields"),
            (F.array_distinct(present) != F.filter(trip, lambda f: F.array_contains(names, f))).alias("reordered"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("data_rows", "short_rows", "long_rows")],
        )
    )
