"""Plain-text ranking reports, one per distinct query text.

A report is the query text, then one line per hit: two spaces and
``rank:doc_id score title``.  The score is printed as the shortest decimal that reads
back as the same double, and a missing title prints as ``null``.  Reports are stored
as text, one file each, in folders named by the SHA-256 of the query text, so that a query
of any length or spelling has its own folder.  Spark's commit protocol marks the whole
table complete only after every report is written.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _shortest_repr(values: pa.Array) -> pa.Array:
    return pa.array([None if v is None else repr(float(v)) for v in values.to_pylist()], pa.string())


_shortest_repr_udf = F.arrow_udf(_shortest_repr, StringType())


def report_key(query: str = "query"):
    return F.replace(F.col(query), F.lit(" "), F.lit("_"))


def render_reports(results: DataFrame) -> DataFrame:
    """report_key, query, report per distinct query text of search results."""
    lines = results.select(
        "query",
        "rank",
        F.concat(
            F.lit("\n  "), F.col("rank").cast("string"), F.lit(":"), F.col("doc_id"), F.lit(" "),
            _shortest_repr_udf(F.col("score")), F.lit(" "), F.coalesce(F.col("title"), F.lit("null")),
        ).alias("line"),
    ).dropDuplicates(["query", "rank"])
    grouped = lines.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("lines"))
    return grouped.select(
        report_key().alias("report_key"),
        "query",
        F.concat(F.col("query"), F.array_join(F.transform("lines", lambda x: x["line"]), "")).alias("report"),
    )


def write_reports(reports: DataFrame, path: str) -> None:
    """Store each report as its own text file under ``query_hash=...`` folders."""
    (
        reports.select(F.sha2("query", 256).alias("query_hash"), "report")
        .repartition("query_hash")
        .write.mode("errorifexists")
        .partitionBy("query_hash")
        .text(path)
    )


_READ_SCHEMA = StructType([StructField("value", StringType()), StructField("query_hash", StringType())])
_FIRST_HIT = "\n  1:"


def _query_of(report: Column, query_hash: Column) -> Column:
    """The query text that opens a report: what precedes a first hit and has the folder's hash."""
    parts = F.split(report, _FIRST_HIT)
    openings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), _FIRST_HIT))
    return F.filter(openings, lambda text: F.sha2(text, 256) == query_hash)[0]


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """report_key, query, report read back from a report folder."""
    raw = spark.read.schema(_READ_SCHEMA).text(path, wholetext=True)
    reports = raw.select("query_hash", F.regexp_replace("value", r"\n\z", "").alias("report"))
    found = reports.select(_query_of(F.col("report"), F.col("query_hash")).alias("query"), "report")
    return found.select(report_key().alias("report_key"), "query", "report")
