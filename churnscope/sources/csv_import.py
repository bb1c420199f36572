"""Import of the customer export from CSV files into a typed table.

Exports come as one file or many. Columns are found by the names in each file's header line, so their order may
differ from file to file, and further columns are ignored. Types are fixed. Text comes back character for character,
with its outer spaces, quotes and line breaks; only an empty field becomes null. Whole numbers may be written with a
zero fraction (``3.0``), as tools do whose integer columns cannot hold nulls.

Lines that do not fit go to a quarantine table with their text and the columns at fault; nothing is guessed or
dropped. Quoted fields may hold line breaks, so a file can only be cut at its start: a file is read by one task, and
large exports should come as many files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.stored import store
from churnscope.sources.tables import SCHEMAS, SchemaError

c = F.col

TABLE = "account_snapshot"
# A name for the line's text and one for a field too many, which no header can carry.
_LINE, _SURPLUS = "\x00line", "\x00surplus"


def headers(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files under ``path`` by their header and whether lines end in CR LF; each header must name every column once."""
    files = spark.read.text(path).inputFiles()

    def header(file: str) -> tuple[tuple[str, ...], bool]:
        first = spark.read.text(file, lineSep="\n").first()
        line = first.value.removeprefix("\ufeff") if first else ""
        return tuple(next(csv.reader([line.removesuffix("\r")]), ())), line.endswith("\r")

    found = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, (names, returns) in zip(files, pool.map(header, files)):
            wrong = [f"{names.count(name)} columns named {name!r}" for name, _ in SCHEMAS[TABLE] if names.count(name) != 1]
            if names and wrong:
                raise SchemaError(f"{file} has " + ", ".join(wrong))
            if names:
                found[names, returns].append(file)
    if not found:
        raise SchemaError(f"no file with a header in {path}")
    return found


def _typed(text: Column, kind: T.DataType) -> Column:
    if kind == T.DateType():
        return F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), text.try_cast("date"))
    if kind == T.LongType():
        return F.when(text.rlike(r"^[+-]?\d+(\.0*)?$"), F.substring_index(text, ".", 1).try_cast("long"))
    return text


def parse(spark: SparkSession, names: tuple[str, ...], returns: bool, files: list[str]) -> DataFrame:
    """The typed columns of files with this header, with ``line`` (its text), ``file`` and ``faults`` (column names).

    ``returns`` tells that lines end in CR LF.
    """
    # Spark keeps the text of lines that miss a field, so one field more is declared than the lines have.
    wanted = dict(SCHEMAS[TABLE])
    fields = [name if name in wanted else f"\x00{k}" for k, name in enumerate(names)]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (*fields, _SURPLUS, _LINE)])
    lines = (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, lineSep="\n", quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=_LINE)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
        .csv(files)
    )
    if returns:  # the return belongs to the line, not to its last field; a closing quote has already cut it off
        without = F.regexp_replace(fields[-1], "\r$", "")
        lines = lines.withColumn(_LINE, F.regexp_replace(_LINE, "\r$", ""))
        lines = lines.withColumn(fields[-1], F.when(F.endswith(_LINE, F.lit('"')), c(fields[-1])).otherwise(without))
    separators = F.length(F.regexp_replace(F.regexp_replace(_LINE, '"[^"]*"', ""), "[^,]", ""))
    too_short = c(fields[-1]).isNull() & (separators < len(fields) - 1)
    faults = [F.when(c(_LINE).isNull() | c(_SURPLUS).isNotNull() | too_short, F.lit("number of fields"))]
    given = {name: F.nullif(c(name), F.lit("")) for name in wanted}
    typed = {name: _typed(text, wanted[name]) for name, text in given.items()}
    faults += [F.when(given[name].isNotNull() & typed[name].isNull(), F.lit(name)) for name in wanted]
    faults += [F.when(given["customer_id"].isNull(), F.lit("customer_id"))]
    return lines.select(
        *[value.alias(name) for name, value in typed.items()],
        F.coalesce(c(_LINE), F.concat_ws(",", *[F.coalesce(c(name), F.lit("")) for name in (*fields, _SURPLUS)])).alias("line"),
        c("_metadata.file_path").alias("file"),
        F.array_compact(F.array(*faults)).alias("faults"),
    )


def import_customers(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the CSV files under ``path`` into ``<out_dir>/customer_import`` and return that table.

    Exact repeated rows are loaded once. Lines that do not fit are written to ``<out_dir>/customer_import_quarantine``
    with ``file, line, faults``. A header without one of the columns is an error, before anything is written.
    """
    parsed = reduce(DataFrame.unionByName, [parse(spark, *kind, files) for kind, files in headers(spark, path).items()]).persist()
    try:
        store(parsed.where(F.size("faults") > 0).select("file", "line", "faults"), f"{out_dir}/customer_import_quarantine")
        fitting = parsed.where(F.size("faults") == 0).select(*[name for name, _ in SCHEMAS[TABLE]])
        return store(fitting.distinct(), f"{out_dir}/customer_import")
    finally:
        parsed.unpersist()
