"""Records of large CSV files, read by many tasks although fields may hold line breaks.

Spark splits a file at any line, and a task cannot see whether its first line
begins a record or stands inside a quoted field. But a field is open exactly when
an odd number of quotes came before. So the quotes of every split are counted
first; their running parity tells each task how its split begins. Each task then
parses the records that lie in its splits. Those that reach over the edge of a
split, if there are any, are put together from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# For each split: its number in file order, and whether it begins its file and inside a field.
Beginnings = dict[int, tuple[int, bool, bool]]


def _beginnings(lines: DataFrame) -> Beginnings:
    quotes = lines.groupBy("split", "file", "start").agg(
        F.sum(F.expr("octet_length(line) - octet_length(replace(line, '\"', ''))")).alias("quotes")
    )
    known, file, inside = {}, None, False
    # One row for each split.
    for number, row in enumerate(quotes.orderBy("file", "start").collect()):
        first = row.file != file
        inside = inside and not first
        known[row.split] = (number, first, inside)
        file, inside = row.file, inside != bool(row.quotes % 2)
    return known


def csv_fields(spark: SparkSession, path: str, columns: list[str], options: dict[str, str], encoding: str = "UTF-8") -> DataFrame:
    """The records of the CSV files at path as text columns, without their header records.

    Quotes inside a quoted field are doubled. The encoding must have quotes and
    line breaks where ASCII has them. An empty field is NULL, and a quoted empty one
    is empty text or what the options give for it. Records that aren't plain CSV are
    left to Spark's parser with these options. The rows come in no particular order.
    """
    place = ("_metadata.file_path", "_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.xxhash64(*place).alias("split"), F.col(place[0]).alias("file"), F.col(place[1]).alias("start")
    )
    known = _beginnings(lines)
    lines = lines.select(F.col("line").cast("binary").alias("line"), "split")
    names = [f"_{k}" for k in range(len(columns))]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, ends, cut in _joined(batches, known):
            if not cut:
                yield from _parsed(text, ends, names, encoding)

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, _, cut in _joined(batches, known):
            if cut:
                number, begins = cut
                yield pa.RecordBatch.from_pydict({"number": [number], "begins": [begins], "piece": [text]})

    fields = lines.mapInArrow(parse, ", ".join(f"{name} string" for name in [*names, "record"]))
    if any(inside for _, _, inside in known.values()):
        # At most two pieces for each split.
        pieces = lines.mapInArrow(cut_pieces, "number long, begins boolean, piece binary").checkpoint()
        in_order = Window.orderBy("number", "begins")
        pieces = pieces.withColumn("of", F.sum(F.col("begins").cast("int")).over(in_order))
        pieces = pieces.groupBy("of").agg(F.array_sort(F.collect_list(F.struct("number", "begins", "piece"))).alias("pieces"))
        whole = F.aggregate("pieces", F.lit(b""), lambda text, p: F.concat(text, p.piece))

        def parse_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    yield from _parsed(text, np.array([len(text)]), names, encoding)

        fields = fields.union(pieces.select(whole.alias("text")).mapInArrow(parse_whole, fields.schema))
    schema = ", ".join(f"{name} STRING" for name in names)
    return fields.withColumn("other", F.from_csv("record", schema, options)).select(
        *[F.coalesce(name, f"other.{name}").alias(column) for name, column in zip(names, columns)]
    )


def _joined(batches: Iterator[pa.RecordBatch], known: Beginnings) -> Iterator[tuple[bytes, np.ndarray, tuple[int, bool] | None]]:
    """Text of whole records and where each ends, or a piece of a record that an edge cuts.

    Of a piece the last value tells the number of its split, and whether its record begins there.
    """
    none = np.array([], dtype=np.int64)
    # Lines of the record at hand; whether a field is open, the record began in an earlier split, and is the header.
    split, pieces, open_, continues, header = None, [], False, False, False
    for batch in batches:
        splits = batch.column("split").to_numpy()
        edges = np.flatnonzero(np.r_[True, splits[1:] != splits[:-1]]) if len(splits) else []
        for begin, end in zip(edges, [*edges[1:], len(splits)]):
            if splits[begin] != split:
                if pieces:
                    yield b"".join(pieces), none, (known[split][0], not continues)
                split, pieces = splits[begin], []
                _, header, open_ = known[split]
                continues = open_
            lines = batch.column("line").slice(begin, end - begin)
            text = b"\n".join([*lines.to_pylist(), b""])
            line_ends = np.cumsum(pc.binary_length(lines).to_numpy().astype(np.int64) + 1)
            quotes = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == ord('"')), line_ends)
            ends = line_ends[(quotes + open_) % 2 == 0]
            open_ = bool((quotes[-1] + open_) % 2)
            at = 0
            if len(ends) and (header or continues):
                at, ends = ends[0], ends[1:]
                if continues:
                    yield b"".join([*pieces, text[:at]]), none, (known[split][0], False)
                pieces, continues, header = [], False, False
            if len(ends):
                earlier = b"".join(pieces)
                yield earlier + text[at : ends[-1]], ends - at + len(earlier), None
                at, pieces = ends[-1], []
            if at < len(text):
                pieces.append(text[at:])
    if pieces:
        yield b"".join(pieces), none, (known[split][0], not continues)


def _is_plain(text: bytes) -> bool:
    """Whether quotes only enclose fields or are doubled, and \\r only stands before \\n."""
    codes = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    quotes = np.flatnonzero(codes == ord('"'))
    edge = np.isin(np.arange(256), list(b'",\r\n'))
    stray = ~edge[codes[quotes - 1]] & ~edge[codes[quotes + 1]]
    return not stray.any() and (b"\r" not in text or text.count(b"\r") == text.count(b"\r\n"))


def _parsed(text: bytes, ends: np.ndarray, names: list[str], encoding: str) -> Iterator[pa.RecordBatch]:
    """The records' fields; records that aren't plain CSV, or have another number of fields, stay whole in a last column."""
    others: list[str] = []
    if _is_plain(text):

        def keep(row: csv.InvalidRow) -> str:
            others.append(row.text)
            return "skip"

        utf8 = text.decode(encoding, "replace").encode()
        table = csv.read_csv(
            pa.BufferReader(utf8),
            csv.ReadOptions(use_threads=False, block_size=len(utf8) + 1, column_names=names),
            csv.ParseOptions(newlines_in_values=True, invalid_row_handler=keep),
            csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()), null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
            ),
        )
        for batch in table.to_batches():
            yield batch.append_column("record", pa.nulls(len(batch), pa.string()))
    else:
        others = [text[a:b].decode(encoding, "replace") for a, b in zip([0, *ends[:-1]], ends)]
    # Without their line ends; empty lines are no records.
    others = [record for record in (other.removesuffix("\n").removesuffix("\r") for other in others) if record]
    if others:
        columns = [pa.nulls(len(others), pa.string()) for _ in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(others, pa.string())], names=[*names, "record"])
