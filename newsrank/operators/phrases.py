"""Phrase search: documents that hold a query's terms side by side, in order.

A phrase is looked up by its rarest term.  Each position of that term in a document fixes where the
phrase would start, and the document's terms from there on must equal the phrase.  Both are in the
document's own row, so matches, which outnumber documents and queries by far, are never shuffled
while the phrases are few enough for Spark to send them to the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.index import term_positions
from newsrank.session import materialize


def _by_rarest_term(docs: DataFrame, analyzed_queries: DataFrame) -> DataFrame:
    """phrase, asked_by, term, place: each distinct phrase with its rarest term and that term's place
    (from 0); none for phrases without a term of the documents."""
    asked = analyzed_queries.where(F.size("terms") > 0).groupBy(F.col("terms").alias("phrase"))
    phrases = materialize(asked.agg(F.collect_list(F.struct("query_id")).alias("asked_by")), "phrases")
    terms = phrases.select("phrase", F.posexplode("phrase").alias("place", "term"))
    known = materialize(terms.select("term").distinct(), "phrase-terms")
    held = docs.select(F.explode(F.array_distinct("terms")).alias("term")).join(known, "term")
    rarest = terms.join(held.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "term").groupBy("phrase").agg(
        F.min_by(F.struct("term", "place"), F.struct("df", "place")).alias("rarest")
    )
    return phrases.join(rarest, "phrase").select("phrase", "asked_by", "rarest.*")


def search_phrases(docs: DataFrame, analyzed_queries: DataFrame) -> DataFrame:
    """query_id, doc_id, n_matches, first_pos, title for every document that holds a query as a phrase.

    ``docs`` has doc_id, title and terms, ``analyzed_queries`` query_id and terms.  Queries with
    equal terms are looked up once; queries without terms give no rows.
    """
    # Spark sends a table to the documents only if it knows beforehand that the table is small.
    wanted = materialize(_by_rarest_term(docs, analyzed_queries), "phrases-by-rarest-term")
    held = docs.select("doc_id", "title", "terms", F.inline(term_positions("terms")))
    starts = F.transform("positions", lambda p: p - F.col("place"))
    whole = F.filter(
        F.filter(starts, lambda s: s >= 1), lambda s: F.slice("terms", s, F.size("phrase")) == F.col("phrase")
    )
    found = held.join(wanted, "term").select("asked_by", "doc_id", "title", whole.alias("starts")).where(F.size("starts") > 0)
    return found.select(
        F.inline("asked_by"), "doc_id", F.size("starts").cast("long").alias("n_matches"),
        F.array_min("starts").cast("long").alias("first_pos"), "title",
    )
