"""Topic clusters and a learned reranker, on Spark ML.

``topic_clusters`` clusters documents by their analyzed terms: hashed term counts,
IDF weighting and L2 normalization, then k-means.  Each topic is described by its most
frequent stems.

``learn_to_rank`` trains a logistic-regression reranker on judged candidates of the
training queries and reorders the best DPH candidates of held-out queries by the
predicted probability of relevance.  Features come from the ranking model only (both
DPH scores, the DPH rank, matched-term coverage, title coverage and document length).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOPICS = 20
TOPIC_TERMS = 5
HASHED_FEATURES = 1 << 18
CANDIDATES = 100
FEATURES = ("score", "score_exact", "log_rank", "coverage", "title_coverage", "log_length")


def topic_clusters(docs: DataFrame, k: int = TOPICS, seed: int = 7) -> DataFrame:
    """doc_id, topic, topic_terms for every document with at least one term."""
    usable = docs.where(F.size("terms") > 0).select("doc_id", "terms")
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASHED_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic"),
    ])
    assigned = pipeline.fit(usable).transform(usable).select("doc_id", F.col("topic").cast("int").alias("topic"), "terms")
    counts = assigned.select("topic", F.explode("terms").alias("term")).groupBy("topic", "term").count()
    w = Window.partitionBy("topic").orderBy(F.col("count").desc(), F.col("term").asc())
    top = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= TOPIC_TERMS)
    described = top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("r", "term"))).alias("t")).select(
        "topic", F.transform("t", lambda x: x["term"]).alias("topic_terms")
    )
    return assigned.join(described, "topic").select("doc_id", "topic", "topic_terms")


def ranking_features(candidates: DataFrame) -> DataFrame:
    """Add the model's feature columns to candidate rows.

    ``candidates`` holds query_id, doc_id, rank, score, score_exact, n_matched,
    query_length, title_matched and doc_length.
    """
    return candidates.select(
        "*",
        F.log1p(F.col("rank").cast("double")).alias("log_rank"),
        (F.col("n_matched") / F.col("query_length")).alias("coverage"),
        (F.col("title_matched") / F.col("query_length")).alias("title_coverage"),
        F.log1p(F.col("doc_length").cast("double")).alias("log_length"),
    )


def train_reranker(training: DataFrame) -> PipelineModel:
    """Fit the reranker on candidate rows with a 0/1 ``label``."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    return pipeline.fit(training)


def rerank(model: PipelineModel, candidates: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id, score: the ``k`` candidates per query the model rates highest."""
    scored = model.transform(candidates).select(
        "query_id", "doc_id", "rank", F.element_at(vector_to_array("probability"), 2).alias("score")
    )
    # Equal probabilities keep the ranking model's order.
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("rank").asc(), F.col("doc_id").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score"
    )
