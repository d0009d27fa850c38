"""Raw article dumps: JSON Lines folders and zip archives of JSON Lines members.

Both readers parse with a declared schema (no type is guessed from the data)
and keep lines that do not parse apart, with the file they came from.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headliner.sources.tables import ARTICLE_COLUMNS, ARTICLES_SCHEMA

CORRUPT = "_corrupt_record"


def parsed_lines(lines: DataFrame, schema: T.StructType = ARTICLES_SCHEMA,
                 line_col: str = "line") -> tuple[DataFrame, Column]:
    """``lines`` without blank ones, with the parsed ``_rec``, and whether a line is broken.

    A line is broken unless it is a JSON object of the declared schema.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = lines.where(F.trim(F.col(line_col)) != "").withColumn(
        "_rec", F.from_json(F.col(line_col), with_corrupt,
                            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}))
    return parsed, F.col("_rec").isNull() | F.col(f"_rec.{CORRUPT}").isNotNull()


def parse_json_lines(lines: DataFrame, schema: T.StructType = ARTICLES_SCHEMA,
                     line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) from a table of JSON text lines.

    Blank lines are skipped. A line that is not a JSON object of the declared
    schema goes to the quarantine with every other column of its row.
    """
    parsed, bad = parsed_lines(lines, schema, line_col)
    others = [c for c in lines.columns if c != line_col]
    records = parsed.where(~bad).select(*[F.col(f"_rec.{f.name}").alias(f.name) for f in schema.fields],
                                        *others)
    quarantine = parsed.where(bad).select(*others, F.col(line_col))
    return records, quarantine


def read_articles_json(spark: SparkSession, path: str, schema: T.StructType = ARTICLES_SCHEMA
                       ) -> tuple[DataFrame, DataFrame]:
    """Read a folder of JSON Lines dumps: (records, quarantine of unparsable lines).

    The quarantine holds ``file`` and ``line``. Text values are kept byte for byte.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file"),
                                         F.col("value").alias("line"))
    records, quarantine = parse_json_lines(lines, schema)
    return records.select(*[f.name for f in schema.fields]), quarantine.select("file", "line")


ZIP_LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line", T.StringType()),
])


#: Lines of a member that are unpacked at a time.
MEMBER_LINES = 10_000


def _member_lines(member: IO[bytes]) -> Iterator[list[str]]:
    """The lines of an open member without their line ends, a bounded number at a time."""
    lines = io.TextIOWrapper(member, encoding="utf-8", newline="\n")
    while some := list(islice(lines, MEMBER_LINES)):
        yield [x.removesuffix("\n").removesuffix("\r") for x in some]


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each archive (path, content) into its members' lines, in batches of bounded length."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            archive = path.as_py().rstrip("/").rsplit("/", 1)[-1]
            # Read in place: a batch can hold many archives, and copies of all would add up.
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    with zf.open(info) as member:
                        for lines in _member_lines(member):
                            yield pa.RecordBatch.from_pydict(
                                {"archive": [archive] * len(lines),
                                 "member": [info.filename] * len(lines), "line": lines},
                                schema=pa.schema([("archive", pa.string()), ("member", pa.string()),
                                                  ("line", pa.string())]))


def zipped_lines(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """The lines of every member of many zip archives, with ``archive`` and ``member``.

    Archives are not splittable, so the file source packs whole archives into tasks by size
    (``spark.sql.files.maxPartitionBytes``): ``binaryFile`` loads one, and a Python worker lists its
    members and splits them into lines. An archive must fit in a task's memory.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInArrow(_unzip_batches, ZIP_LINES_SCHEMA)
