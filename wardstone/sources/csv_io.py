"""Headed CSV hand-off files that round-trip staged tables without loss.

Spark's CSV defaults lose information: NULL and '' collapse, surrounding
spaces are trimmed on write and quotes are escaped with a backslash.  The
options below write NULL as ``\\N`` and '' as a quoted empty field, keep spaces, double embedded quotes (RFC 4180) and write
wall-clock timestamps with their seconds.  Reading always applies the
declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstone.sources.store import TableStore

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# NULL is written as this marker (as in PostgreSQL's COPY); '' is written as "".
NULL_MARK = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "multiLine": "true",
}
# A field may hold line breaks, so one task reads a file whole: no file gets more rows than this.
ROWS_PER_FILE = 250_000


def _replace_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    text = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.regexp_replace(df[c], pattern, replacement).alias(c) if c in text else df[c]
                       for c in df.columns])


def _mark_text(df: DataFrame) -> DataFrame:
    """Puts one more backslash before text that would read as the NULL marker."""
    return _replace_text(df, r"\A(\\+N)\z", r"\\$1")


def _unmark_text(df: DataFrame) -> DataFrame:
    return _replace_text(df, r"\A\\(\\+N)\z", "$1")


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a folder of headed CSV files, of at most ``ROWS_PER_FILE`` rows each, at a path that must not exist yet."""
    _mark_text(df).write.options(**CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a headed CSV folder with a declared schema; bad rows fail the read."""
    return _unmark_text(_read_marked(spark, path, schema))


def _read_marked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.options(**CSV_OPTIONS).option("emptyValue", "").option("mode", "FAILFAST")
            .option("enforceSchema", "false").schema(schema).csv(path))


def read_checked(spark: SparkSession, path: str, schema: T.StructType, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Reads every row of headed CSV files, also those that don't fit, and says which rules it breaks.

    ``rules`` holds a name, a column and the condition that breaks the rule;
    NULL breaks none.  Adds ``broken``, an array of ``rule`` and
    ``column_name``, and ``line``, the text of a row that does not fit the
    declared types (rule ``unreadable``).
    """
    wide = T.StructType([*schema.fields, T.StructField("line", T.StringType())])
    rows = (spark.read.options(**CSV_OPTIONS).option("emptyValue", "").option("mode", "PERMISSIVE")
            .option("enforceSchema", "false").option("columnNameOfCorruptRecord", "line").schema(wide).csv(path))
    values = _unmark_text(rows.select(*schema.fieldNames(), F.struct("line").alias("raw"))).select(
        *schema.fieldNames(), "raw.line")

    def entry(rule: str, column: str | None) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name"))

    found = F.array_compact(F.array(*[F.when(condition, entry(rule, column)) for rule, column, condition in rules],
                                    F.when(F.lit(False), entry("", None))))
    unreadable = F.col("line").isNotNull()
    return values.select(*schema.fieldNames(), "line", F.when(unreadable, F.array(entry("unreadable", None)))
                         .otherwise(found).alias("broken"))


def load_checked(store: TableStore, name: str, path: str, schema: T.StructType,
                 rules: list[tuple[str, str, Column]]) -> tuple[int, int]:
    """Loads CSV files into the staging table ``name``, and rows that break a rule into the same place beside it.

    Both come from one pass over the files, which also counts them.  Returns
    the number of rows in the files and how many of them were set aside.
    """
    seen = Observation()
    bad = (F.size("broken") > 0).cast("int")
    rows = read_checked(store.spark, path, schema, rules).withColumn("rejected", bad).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"))
    store.publish_with(f"{name}_checked", lambda p: rows.write.partitionBy("rejected").parquet(p))
    return seen.get["rows"], seen.get["rejected"]


def read_loaded(store: TableStore, name: str, schema: T.StructType, rejected: bool = False) -> DataFrame:
    """The staging table that :func:`load_checked` loaded, or the rows set aside with the rules they break."""
    wide = T.StructType([*schema.fields, T.StructField("line", T.StringType()), T.StructField("rejected", T.IntegerType()),
                         T.StructField("broken", T.ArrayType(T.StructType([T.StructField("rule", T.StringType()),
                                                                          T.StructField("column_name", T.StringType())])))])
    rows = store.spark.read.schema(wide).parquet(*store.current_paths(f"{name}_checked")).where(
        F.col("rejected") == int(rejected))
    return rows.select(*schema.fieldNames(), *(["broken", "line"] if rejected else []))


def export_csv(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Publishes ``df`` as the next CSV version of ``name``; returns it read back.

    Earlier exports stay on disk; the new one replaces them as the current
    version once it is completely written.
    """
    path = store.publish_with(name, lambda p: write_csv(df, p))
    return read_csv(store.spark, path, df.schema)


def load_staging(spark: SparkSession, path: str, schema: T.StructType, id_col: str | None = None) -> DataFrame:
    """Loads headed CSV files into a typed staging table, optionally numbering rows.

    Rows that do not fit ``schema`` fail the load.  With ``id_col`` the rows
    get ids 1..N in file order: by file, then split, then position in the
    split, which a scan reproduces on every execution.
    """
    from wardstone.operators.numbering import number_rows

    if id_col is None:
        return read_csv(spark, path, schema)
    df = _read_marked(spark, path, schema)
    positioned = df.withColumns({
        "__file": F.col("_metadata.file_path"),
        "__split": F.col("_metadata.file_block_start"),
        "__row": F.monotonically_increasing_id(),
    })
    numbered = number_rows(positioned, ["__file", "__split", "__row"], id_col)
    return _unmark_text(numbered.select(id_col, *schema.fieldNames()))
