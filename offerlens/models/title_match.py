"""Predict whether a page title matches a given catalog product."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    exists,
    greatest,
    length,
    lit,
    log1p,
    regexp_replace,
    size,
    upper,
)

from offerlens.functions.text import tokens
from offerlens.models.training import TRAIN, usage, with_probability
from offerlens.operators.tables import compute_once
from offerlens.scratch import scratch_table

_REG_PARAM = 0.01
_N_HASH_FEATURES = 1 << 10


def score_pairs(labels: DataFrame) -> DataFrame:
    """Add the dataset split (``usage``) and match probability (``score``) to each title-product pair.

    Product variants differ mainly in their model code, and accessory titles contain the full product name. So besides
    token overlap, the features capture whether the codes match and which words appear only in the title.
    """
    split = usage(col("is_match"), col("label_id")).alias("usage")
    pairs = scratch_table(
        _with_features(labels).select(*labels.columns, split, "features")
    )
    training = pairs.filter(col("usage") == TRAIN).select(
        "features", col("is_match").cast("double").alias("label")
    )
    return with_probability(pairs, training, "score", _REG_PARAM).select(
        *labels.columns, "usage", "score"
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    tokenized = compute_once(
        pairs,
        title_words=tokens(_normalize_text(col("title"))),
        product_words=tokens(_normalize_text(col("product"))),
    )
    title = col("title_words")
    product = col("product_words")
    shared = array_intersect(title, product)
    title_only = array_except(title, product)
    product_only = array_except(product, title)
    features = {
        "share_of_product": size(shared) / greatest(size(product), lit(1)),
        "share_of_title": size(shared) / greatest(size(title), lit(1)),
        "n_shared": log1p(size(shared)),
        "shares_code": exists(shared, _is_model_code),
        "adds_code": exists(title_only, _is_model_code),
        "lacks_code": exists(product_only, _is_model_code),
        "adds_number": exists(title_only, _is_number),
        "lacks_number": exists(product_only, _is_number),
    }
    featurized = tokenized.withColumns(
        {name: feature.cast("double") for name, feature in features.items()}
    )
    hashing_tf = HashingTF(
        inputCol="added_words",
        outputCol="added_slots",
        numFeatures=_N_HASH_FEATURES,
        binary=True,
    )
    hashed = hashing_tf.transform(
        featurized.withColumn(
            "added_words", F.filter(title_only, lambda word: ~_is_model_code(word))
        )
    )
    return VectorAssembler(
        inputCols=[*features, "added_slots"], outputCol="features"
    ).transform(hashed)


def _normalize_text(text: Column) -> Column:
    """Normalize case and hyphens so that "weiß" matches "WEISS" and "XZ-5834V" matches "XZ5834V"."""
    return regexp_replace(
        upper(text), r"(?<=\p{L})-(?=\p{Nd})|(?<=\p{Nd})-(?=\p{L})", ""
    )


def _is_model_code(word: Column) -> Column:
    return (length(word) >= 5) & word.rlike(r"\p{L}") & word.rlike(r"\p{Nd}")


def _is_number(word: Column) -> Column:
    return ~word.rlike(r"\p{L}")
