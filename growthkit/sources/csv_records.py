"""Reading large CSV files side by side although quoted fields may hold line breaks.

Spark splits a CSV file over tasks only if every line is a record. Otherwise one task reads
the whole file. Here the files are split as text: a first pass tells for each stretch of a file
whether it starts within a quoted field, and then every stretch is cut into records by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# A line that ends within a quoted field. A quote opens a field only as its first character.
OPEN = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}(?![\s\S])'


def _ends_open(opened: bool, line: str) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before."""
    return opened if '"' not in line else re.match(OPEN, '"' + line if opened else line) is not None


def lines_are_records(lines: DataFrame) -> bool:
    """Whether Spark may take every line as a record: none ends within quotes, holds a carriage return or is only white space."""
    apart = F.col("line").rlike(OPEN) | F.contains("line", F.lit("\r")) | F.col("line").rlike(r"^[\x00-\x20]+$")
    return lines.filter(apart).isEmpty()


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, start, line)``: the lines in order, with the file and the offset of the stretch that a task reads."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))


def _stretches(parts: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The lines of a task by stretch."""
    rows = (row for part in parts for row in zip(part["file"], part["start"], part["line"]))
    for key, group in groupby(rows, key=lambda row: row[:2]):
        yield key, (row[2] for row in group)


def _ends(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How each stretch ends if it starts outside a quoted field, and if it starts within one."""
    for (file, start), lines in _stretches(parts):
        outside, within, first = False, True, None
        for line in lines:
            first = line if first is None else first
            same, outside = outside == within, _ends_open(outside, line)
            within = outside if same else _ends_open(within, line)
        yield pd.DataFrame({"file": [file], "start": [start], "outside": [outside], "within": [within],
                            "returns": [first.endswith("\r")], "other": ["\r" in first[:-1]]})


def _heads(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines at the start of each stretch that belong to a record begun before it."""
    for (file, start), lines in _stretches(parts):
        head, opened = [], True
        for line in lines:
            if opened:
                head.append(line)
                opened = _ends_open(True, line)
        yield pd.DataFrame({"file": [file], "start": [start], "head": ["\n".join(head)]})


def csv_records(lines: DataFrame) -> DataFrame | None:
    """``record``: the text of each record but the headers; None for files whose lines end in a bare carriage return."""
    portable(csv_records)
    ends = sorted(lines.mapInPandas(_ends, "file string, start long, outside boolean, within boolean, returns boolean, other boolean").collect())
    if any(end.other for end in ends if end.start == 0):
        return None
    begun, opened = {}, False  # for each stretch, whether it starts within a quoted field
    for end in ends:
        begun[end.file, end.start] = opened = opened and end.start > 0
        opened = end.within if opened else end.outside
    returns = {end.file for end in ends if end.start == 0 and end.returns}
    within = [key for key, opened in begun.items() if opened]
    heads = {}
    if within:
        begun_before = F.broadcast(lines.sparkSession.createDataFrame(within, "file string, start long"))
        found = lines.join(begun_before, ["file", "start"], "left_semi").mapInPandas(_heads, "file string, start long, head string")
        heads = {(row.file, row.start): row.head for row in found.collect()}
    # What follows each stretch: the rest of its last record, which may go on over several others.
    rests, rest = {}, []
    for end in reversed(ends):
        key = end.file, end.start
        rests[key] = rest
        rest = [] if key not in heads else [heads[key], *(rest if _ends_open(True, heads[key]) else [])]

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, stretch in _stretches(parts):
            skipped, header, opened, record, records = begun[key], key[1] == 0, False, [], []
            for line in stretch:
                if skipped:
                    skipped = _ends_open(True, line)
                    continue
                record.append(line)
                opened = _ends_open(opened, line)
                if not opened:
                    records.append("\n".join(record))
                    record = []
                    if len(records) == 10_000:
                        yield frame(key, records, header)
                        header, records = False, []
            if record:
                records.append("\n".join(record + rests[key]))
            yield frame(key, records, header)

    def frame(key: tuple[str, int], records: list[str], header: bool) -> pd.DataFrame:
        if key[0] in returns:
            records = [record.removesuffix("\r") for record in records]
        return pd.DataFrame({"record": [record for record in records if record][header:]}, dtype="object")

    return lines.mapInPandas(cut, "record string")
