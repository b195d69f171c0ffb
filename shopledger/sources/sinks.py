"""Writing tables out: the warehouse store, CSV reports for people, and external databases.

Every write replaces the previous contents (``mode("overwrite")``), so a rerun over the
same input leaves the same state, and every writer returns the row counts read back from
what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The CSV dialect of the reports: header row, '"' quotes doubled inside a field, NULL as
# an empty field, spaces kept as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _counts(spark: SparkSession, names_and_frames: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    """Row counts of several read-back tables as one DataFrame ``(label, row_count)``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count") for n, df in names_and_frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> None:
    """Replace the parquet table ``name`` under ``root``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_location(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


def write_csv_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each report as CSV with a header under ``root/<name>``; returns ``(report, row_count)``.

    Each report is a folder of part files written in parallel; a field holding a comma,
    quote or line break is quoted with quotes doubled, and reading back with
    :func:`read_csv_report` gives the original rows and text.
    """
    for name, df in reports.items():
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(table_location(root, name))
    return _counts(spark, [(n, read_csv_report(spark, root, n, reports[n].schema)) for n in reports], "report")


def read_csv_report(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read a CSV report back in the dialect it was written in (quoted line breaks allowed)."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(table_location(root, name))


def export_jdbc(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace each table of the same name in the database at ``url``; returns the counts read back.

    Amounts keep their declared decimal scale: quantity x money is ``decimal(28,5)`` in the
    warehouse, which databases with a 31-digit decimal limit still store exactly. Writes
    run in parallel, one connection per partition.
    """
    props = dict(properties or {})
    for name, df in tables.items():
        df.write.mode("overwrite").jdbc(url, name, properties=props)
    return _counts(spark, [(n, spark.read.jdbc(url, n, properties=props)) for n in tables], "table_name")
