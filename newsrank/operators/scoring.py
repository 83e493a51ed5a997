"""Candidate matching and DPH scoring.

A document is a candidate for a query when it holds at least one query term (OR
matching).  Candidates come from an equi-join of the query terms with the postings on
``term`` — no (query, document) pair without a shared term is ever formed.  Spark
chooses the join: the query-term side is broadcast by adaptive execution when its
measured size is small, and a sort-merge join with skew splitting handles the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions.dph import dph_term_score, mean_length
from newsrank.operators.index import CorpusStats


def query_terms(analyzed_queries: DataFrame) -> DataFrame:
    """query_id, query_length, pos (from 1), term: one row per query term position."""
    return analyzed_queries.select(
        "query_id",
        F.size("terms").alias("query_length"),
        F.posexplode("terms").alias("pos0", "term"),
    ).select("query_id", "query_length", (F.col("pos0") + 1).alias("pos"), "term")


def match_candidates(postings: DataFrame, qterms: DataFrame) -> DataFrame:
    """query_id, query_length, pos, term, doc_id, tf, doc_length for every matching posting."""
    return qterms.join(postings, "term").select(
        "query_id", "query_length", "pos", "term", "doc_id", "tf", "doc_length"
    )


def score_terms(
    matches: DataFrame, lexicon: DataFrame, stats: CorpusStats, arithmetic: str = "truncated"
) -> DataFrame:
    """Matches plus cf and the DPH term_score (cf is looked up unless already present)."""
    avgdl = mean_length(stats.n_docs, stats.total_terms, arithmetic)
    scored = matches if "cf" in matches.columns else matches.join(lexicon.select("term", "cf"), "term")
    return scored.withColumn(
        "term_score",
        dph_term_score(
            F.col("tf"), F.col("cf"), F.col("doc_length"), F.lit(stats.n_docs), F.lit(avgdl), arithmetic
        ),
    )


def score_query_terms(
    postings: DataFrame, lexicon: DataFrame, qterms: DataFrame, stats: CorpusStats, arithmetic: str = "truncated"
) -> DataFrame:
    """Term scores of every match, with cf attached to the query terms before matching.

    The lexicon meets only the (small) query-term table, so the postings side of the
    plan is joined once, against a table the size of the queries' terms, and is never
    shuffled to meet the lexicon.
    """
    with_cf = qterms.join(lexicon.select("term", "cf"), "term")
    matches = with_cf.join(postings, "term").select(
        "query_id", "query_length", "pos", "term", "cf", "doc_id", "tf", "doc_length"
    )
    return score_terms(matches, lexicon, stats, arithmetic)


def score_documents(term_scores: DataFrame) -> DataFrame:
    """query_id, doc_id, score: term scores summed in query-term order over the query length.

    Summing in position order makes every score independent of partitioning, so exact
    copies of a document tie exactly and the doc_id tie-break is reliable.
    """
    parts = F.array_sort(F.collect_list(F.struct("pos", "term_score")))
    total = F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x["term_score"])
    return (
        term_scores.groupBy("query_id", "doc_id", "query_length")
        .agg(total.alias("total"))
        .select("query_id", "doc_id", (F.col("total") / F.col("query_length")).alias("score"))
    )
