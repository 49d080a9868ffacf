"""CSV lists of two columns, read record by record and by many tasks at once.

A quoted field may hold newlines, so where a record begins depends on all quotes
before it.  A first pass counts the quotes of every byte range of a file; their
running sum tells whether a range begins inside a quoted field.  From there each
range finds its first record by itself.

Files of another form (a wrong header, another number of fields, stray or
unclosed quotes, bytes that are not UTF-8) are reported with the place of the
first fault and left out as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.functions.paths import base_name, shard_id
from shardalign.session import written_table
from shardalign.sources.listing import list_folder
from shardalign.sources.npy import _open_input

SPLIT_BYTES = 32 * 1024 * 1024
BLOCK_BYTES = 1024 * 1024
BATCH_RECORDS = 10_000

FIELD = rb'(?:"([^"]*(?:""[^"]*)*)"|([^",\r\n]*))'
RECORD = re.compile(FIELD + b"," + FIELD + rb"(?:\r\n|\n|\Z)")


@dataclass(frozen=True)
class CsvLists:
    """``records``: ``path, record_no`` (from 0 in its file), ``first, second``.
    ``files``: ``path, n_records`` of the files read, in their order, with a running ``file_index``.
    ``rejected``: ``path, position, reason`` of the files left out."""

    records: DataFrame
    files: DataFrame
    rejected: DataFrame


def _blocks(f, begin: int, end: int) -> Iterator[bytes]:
    f.seek(begin)
    while begin < end and (block := f.read(min(BLOCK_BYTES, end - begin))):
        yield block
        begin += len(block)


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for path, begin, end in zip(*(batch.column(c).to_pylist() for c in ("path", "begin", "end"))):
            with _open_input(path) as f:
                counts.append(sum(block.count(b'"') for block in _blocks(f, begin, end)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, "quotes"])


def record_end(f, begin: int, size: int, quoted: bool) -> int:
    """Where the first record that ends at or after ``begin`` is over; ``quoted`` says whether ``begin`` is inside a field."""
    inside = int(quoted)
    for block in _blocks(f, begin, size):
        data = np.frombuffer(block, np.uint8)
        quotes = np.cumsum(data == ord('"')) + inside
        ends = np.flatnonzero((data == ord("\n")) & (quotes % 2 == 0))
        if len(ends):
            return begin + int(ends[0]) + 1
        begin, inside = begin + len(block), int(quotes[-1])
    return size


def parse(data: bytes) -> Iterator[tuple[int, str, str]]:
    """Position and fields of each record; raises ``ValueError`` at the first that is none."""
    at = 0
    while at < len(data):
        found = RECORD.match(data, at)
        if not found:
            raise ValueError(at, "not a record of two fields")
        quoted_a, plain_a, quoted_b, plain_b = found.groups()
        fields = [plain if quoted is None else quoted.replace(b'""', b'"') for quoted, plain in ((quoted_a, plain_a), (quoted_b, plain_b))]
        try:
            yield at, *(field.decode("utf-8") for field in fields)
        except UnicodeDecodeError:
            raise ValueError(at, "not UTF-8") from None
        at = found.end()


def _read_records(header: tuple[str, str]):
    names = ["path", "part", "row", "first", "second", "position", "reason"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def rows(path: str, part: int, begin: int, end: int, size: int, quoted: bool, quoted_end: bool) -> Iterator[tuple]:
        with _open_input(path) as f:
            begin = record_end(f, begin, size, quoted) if part else 0
            end = record_end(f, end, size, quoted_end) if end < size else size
            f.seek(begin)
            data = f.read(max(0, end - begin))
        row = 0
        try:
            records = parse(data)
            if part == 0 and next(records, (0,))[1:] != header:
                raise ValueError(0, "another header")
            for _, first, second in records:
                yield path, part, row, first, second, None, None
                row += 1
        except ValueError as e:
            yield path, part, None, None, None, begin + e.args[0], e.args[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ranges in batch.to_pylist():
                held = []
                for row in rows(**ranges):
                    held.append(row)
                    if len(held) == BATCH_RECORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    return read


def read_csv_lists(spark: SparkSession, path: str, header: tuple[str, str] = ("url", "caption"), split_bytes: int = SPLIT_BYTES) -> CsvLists:
    """Read the CSV file or the ``*.csv`` files of the folder at ``path``, all with the given ``header``.

    Files are taken by the number in their name, then by name.  Records end in LF
    or CRLF.  Fields come as they stand in the file; a missing value is an empty
    text.
    """
    files = list_folder(spark, path, "*.csv").select("path", F.col("size_bytes").alias("size"))
    part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.lit(0), F.ceil(F.col("size") / split_bytes) - 1).cast("bigint")))
    ranges = written_table(files.select("path", "size", part.alias("part")))
    begin = F.col("part") * split_bytes
    ranges = ranges.select("path", "part", begin.alias("begin"), F.least(begin + split_bytes, "size").alias("end"), "size")
    tasks = max(1, ranges.count())
    counted = ranges.repartition(tasks).mapInArrow(_count_quotes, "path string, part bigint, begin bigint, end bigint, size bigint, quotes bigint")
    upto = F.sum("quotes").over(Window.partitionBy("path").orderBy("part"))
    states = counted.select("path", "part", "begin", "end", "size", ((upto - F.col("quotes")) % 2 == 1).alias("quoted"), (upto % 2 == 1).alias("quoted_end"))
    fields = "path string, part bigint, row bigint, first string, second string, position bigint, reason string"
    read = written_table(written_table(states).repartition(tasks).mapInArrow(_read_records(header), fields))

    faults = F.min(F.when(F.col("reason").isNotNull(), F.struct("position", "reason"))).alias("fault")
    parts = written_table(read.groupBy("path", "part").agg(F.count("row").alias("n"), faults))
    per_file = parts.groupBy("path").agg(F.sum("n").alias("n_records"), F.min("fault").alias("fault"))
    known = written_table(files.select("path").join(per_file, "path", "left"))
    # One row per file.
    in_order = Window.orderBy(shard_id("path"), base_name("path"))
    good = known.where("fault IS NULL").select("path", F.coalesce("n_records", F.lit(0)).alias("n_records"))
    offsets = parts.select("path", "part", (F.sum("n").over(Window.partitionBy("path").orderBy("part")) - F.col("n")).alias("offset"))
    sound = written_table(offsets.join(good.select("path"), "path"))
    records = read.join(sound, ["path", "part"]).select("path", (F.col("offset") + F.col("row")).alias("record_no"), "first", "second")
    return CsvLists(
        records,
        written_table(good.withColumn("file_index", (F.row_number().over(in_order) - 1).cast("bigint"))),
        known.where("fault IS NOT NULL").select("path", "fault.*"),
    )
