"""Named Parquet tables of a data folder: ``{folder}/{name}.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables of one data folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def articles(self) -> DataFrame:
        return self.read("articles")

    @property
    def article_feed(self) -> DataFrame:
        return self.read("article_feed")

    @property
    def queries(self) -> DataFrame:
        return self.read("queries")

    @property
    def judgments(self) -> DataFrame:
        return self.read("judgments")

    @property
    def stopwords(self) -> DataFrame:
        return self.read("stopwords")
