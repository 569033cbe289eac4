"""Delimited text and JSON documents: packing, exporting and reading back.

Landed files are read with explicit all-text schemas (never inferred) and
fail the job on a malformed line or document, rather than silently dropping it.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands in for a quoted empty field while reading, so it stays apart from
#: an unquoted empty field (which means NULL).
_EMPTY_MARK = "\u0001"


def text_value(c: Column, dtype: T.DataType) -> Column:
    """A value as text: integers in decimal, dates yyyy-MM-dd, booleans
    true/false, doubles in Spark's shortest round-trip form, text unchanged."""
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, "true").when(~c, "false")
    return c.cast("string")


def as_text(df: DataFrame, columns: Sequence[str] | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """All (or the listed) columns as text, optionally renamed."""
    rename = rename or {}
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = columns or df.columns
    return df.select(*[text_value(F.col(c), fields[c]).alias(rename.get(c, c)) for c in cols])


def pack_json(df: DataFrame, keys: dict[str, str], out: str = "load_result", keep: Sequence[str] = ()) -> DataFrame:
    """Pack columns into one JSON object of text values per row.

    ``keys`` maps JSON key to column. NULL values keep their key as JSON null.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    obj = F.struct(*[text_value(F.col(c), fields[c]).alias(k) for k, c in keys.items()])
    return df.select(*keep, F.to_json(obj, {"ignoreNullFields": "false"}).alias(out))


def export_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` (text columns) as comma-separated files with a header,
    replacing an earlier export at ``path`` whole.

    NULL is an empty unquoted field, empty text ``""``; fields holding the
    delimiter, a quote or a line break are quoted with inner quotes doubled.
    Leading and trailing spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the files at ``path``."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return next(csv.reader(io.StringIO(first[0][0])))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read comma-separated files with a header, every column as text.

    Columns are picked by header name, ignoring case, and named in lower
    case. An unquoted empty field is NULL, a quoted empty field empty text.
    Quoted fields may span lines. A malformed line fails the job, and so
    does a file whose header differs from the others'.
    """
    header = csv_header(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in header])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    by_lower = {n.lower(): n for n in header}
    wanted = [c.lower() for c in (columns or header)]
    missing = [c for c in wanted if c not in by_lower]
    if missing:
        raise ValueError(f"columns not in header of {path}: {missing}")

    def fix(c):
        return F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c))

    return df.select(*[fix(by_lower[c]).alias(c) for c in wanted])


def load_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick text columns by name and cast strictly to ``schema``; a present
    value that does not convert fails the job."""
    from salesledger.functions import strict_cast, strict_date

    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(strict_date(c, f.name).alias(f.name))
        else:
            cols.append(strict_cast(c, f.dataType.simpleString(), f.name).alias(f.name))
    return df.select(*cols)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A comma-separated seed file with a header, typed by ``schema``."""
    return load_typed(read_csv_text(spark, path, schema.fieldNames()), schema)


def one_line(doc: Column) -> Column:
    """A JSON document on one line. Raw line breaks can only be whitespace
    between tokens in valid JSON, so they become spaces."""
    return F.regexp_replace(doc, "[\r\n]", " ")


def read_json_documents(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """One unparsed document per element: ``layout`` is 'array' (each file
    holds one top-level JSON array) or 'lines' (one document per line).

    Returns (file, position, document) with 1-based positions per file. Each
    file is read whole by one task; a file that is not valid JSON fails the
    job instead of giving no rows.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value")
    )
    if layout == "array":
        docs = F.from_json(F.col("value"), T.ArrayType(T.StringType()), {"mode": "FAILFAST"})
        items = files.select("file", F.posexplode(docs).alias("pos", "document"))
    elif layout == "lines":
        lines = F.split(F.col("value"), "\r?\n")
        docs = F.filter(lines, lambda line: F.trim(line) != "")
        items = files.select("file", F.posexplode(docs).alias("pos", "document"))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    doc = F.col("document")
    valid = F.when(
        doc.isNotNull() & F.try_parse_json(doc).isNull(), F.raise_error(F.lit("malformed JSON document"))
    ).otherwise(doc)
    return items.select("file", (F.col("pos") + 1).cast("bigint").alias("position"), valid.alias("document"))


def write_json_lines(docs: DataFrame, path: str, doc_col: str = "document") -> None:
    """Write one document per line (JSON lines), replacing ``path``."""
    docs.select(one_line(F.col(doc_col)).alias("value")).write.mode("overwrite").text(path)


def write_json_array(docs: DataFrame, path: str, order_by: str, doc_col: str = "document") -> None:
    """Write all documents, in ``order_by`` order, as one file holding a single
    top-level JSON array. One file means one task: for bounded tables such as
    rule sets, not for facts."""
    n = F.row_number().over(Window.orderBy(order_by))
    numbered = docs.select(n.alias("__n"), one_line(F.col(doc_col)).alias("__d"))
    last = numbered.agg(F.max("__n").alias("__last"))
    body = numbered.crossJoin(last).select(
        F.col("__n").cast("double").alias("__k"),
        F.concat(F.col("__d"), F.when(F.col("__n") < F.col("__last"), F.lit(",")).otherwise(F.lit(""))).alias("value"),
    )
    spark = docs.sparkSession
    edges = spark.createDataFrame([(0.0, "["), (float("inf"), "]")], "__k double, value string")
    edges.unionByName(body).orderBy("__k").coalesce(1).select("value").write.mode("overwrite").text(path)
