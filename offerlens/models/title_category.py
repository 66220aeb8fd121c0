"""Classify titles into categories using naive Bayes over their words.

The model is a table of word weights that is joined to the titles, so the vocabulary can have any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, log, log1p, rint

from offerlens.functions.text import tokens
from offerlens.models.training import TRAIN, usage
from offerlens.operators.catalog import deduplicate_catalog
from offerlens.operators.groups import first_per_group
from offerlens.operators.joins import lookup_join
from offerlens.scratch import scratch_table

# Additive smoothing: the pseudocount per word, distributed across categories in proportion to their priors.
_SMOOTHING = 1.0
# Weights are scaled by this factor and rounded to integers, so that their sum does not depend on word order.
_SCALE = 1e6


def categorise_titles(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every catalog name and offer title with its ``usage``, ``known_category`` and ``predicted_category``.

    Titles with only out-of-vocabulary words fall back to the most frequent category.
    """
    offer_titles = (
        offers.filter(col("product").isNotNull()).select("product").distinct()
    )
    titles = scratch_table(
        offer_titles.join(deduplicate_catalog(catalog), "product", "full").select(
            col("product").alias("title"),
            usage(col("category"), col("catalog_id")).alias("usage"),
            col("category").alias("known_category"),
            tokens(col("product")).alias("words"),
        )
    )
    training = titles.filter(col("usage") == TRAIN).withColumnRenamed(
        "known_category", "category"
    )
    priors = training.groupBy("category").agg(
        (count("*") / max(training.count(), 1)).alias("prior")
    )
    counts = (
        training.select("category", explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    lift = log1p(col("count") / (_SMOOTHING * col("prior")))
    weights = lookup_join(counts, priors, ["category"]).withColumn(
        "weight", rint(lift * _SCALE)
    )

    weighted_words = titles.select("title", explode("words").alias("word")).join(
        weights, "word"
    )
    scores = weighted_words.groupBy("title", "category", "prior").agg(
        (F.sum("weight") / _SCALE).alias("lift")
    )
    best = first_per_group(
        scores, ["title"], [(log("prior") + col("lift")).desc(), "category"]
    )
    fallback_category = (
        priors.orderBy(desc("prior"), "category").limit(1).select("category").scalar()
    )
    return titles.join(best, "title", "left").select(
        "title",
        "usage",
        "known_category",
        coalesce("category", fallback_category).alias("predicted_category"),
    )
