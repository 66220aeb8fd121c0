"""Exact Jaccard similarity join on tokenized text, without an all-pairs comparison.

Texts with the same tokens share one *token set*, identified by the ``wording`` column. Tokens are sorted by
ascending frequency, and two sets can only be similar if their first shared tokens fall within a prefix of both
(prefix filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Sets are therefore
compared only if they share a *signature* (blocking key): one rare prefix token, or a chain of two or three if the
tokens are frequent. Chaining prevents a common token, such as a brand or colour, from creating an oversized block.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    element_at,
    explode,
    least,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from offerlens.functions.text import tokens
from offerlens.operators.groups import first_per_group
from offerlens.operators.joins import find_skewed_keys, lookup_join, tiled_join
from offerlens.scratch import scratch_table

# A signature is extended by another token while its estimated block size (in token sets) exceeds this limit.
_MAX_BLOCK_SIZE = 32
_MAX_CHAIN_LENGTH = 3


def with_token_set(
    df: DataFrame, text_col: str, side: Column | None = None
) -> DataFrame:
    """Add the text's ``tokens``, a boolean ``side``, and a token set ID ``wording`` hashed from both.

    A text without tokens is not similar to any other, so its ID is derived from the raw text instead.
    """
    tokenized = df.withColumns(
        {
            "tokens": sort_array(tokens(col(text_col))),
            "side": lit(False) if side is None else side,
        }
    )
    normalized_text = when(F.size("tokens") > 0, array_join("tokens", " ")).otherwise(
        col(text_col)
    )
    return tokenized.withColumn(
        "wording",
        unhex(md5(concat_ws(" ", col("side").cast("string"), normalized_text))),
    )


def find_similar_pairs(tokenized: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each unique pair ``a``, ``b`` of distinct token sets whose ``similarity`` meets the threshold."""
    token_sets = _sort_tokens_by_frequency(tokenized)
    shorter, longer = _build_signatures(token_sets, threshold, across_sides=False)
    candidates = _generate_candidates(
        shorter, longer, threshold, find_skewed_keys(shorter, "signature")
    )
    return _verify_candidates(candidates, token_sets, threshold)


def find_best_matches(
    tokenized: DataFrame, text_col: str, threshold: Fraction
) -> DataFrame:
    """Match each false-side ``wording`` to the ``closest`` true-side text whose ``similarity`` meets the threshold.

    Ties are broken by code point order. Texts with the same token count and the same suffix from a signature onward
    tie for any set whose overlap starts at that signature, so only the first is kept when signatures are skewed.
    """
    token_sets = _sort_tokens_by_frequency(tokenized)
    target_texts = (
        tokenized.filter("side")
        .groupBy("wording")
        .agg(F.min(text_col).alias("closest"))
    )
    shorter, longer = _build_signatures(token_sets, threshold, across_sides=True)
    skewed_keys = find_skewed_keys(shorter, "signature")
    if skewed_keys is not None:
        shorter, longer = (
            scratch_table(_deduplicate_signatures(signatures, target_texts))
            for signatures in (shorter, longer)
        )
        skewed_keys = find_skewed_keys(shorter, "signature")
    pairs = _verify_candidates(
        _generate_candidates(shorter, longer, threshold, skewed_keys),
        token_sets,
        threshold,
    )
    best_matches = first_per_group(
        lookup_join(pairs, target_texts.toDF("b", "closest"), ["b"]),
        ["a"],
        [desc("similarity"), "closest"],
    )
    return best_matches.select(col("a").alias("wording"), "closest", "similarity")


def find_spanning_pairs(tokenized: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a subset of the pairs from ``find_similar_pairs`` that yields the same connected components.

    Near-duplicates of one text are all pairwise similar, so enumerating their pairs takes quadratic work. Token
    sets with a skewed signature are therefore first compared with one representative, the hub. Sets that match
    the hub are already connected and need not be compared with each other.
    """
    token_sets = _sort_tokens_by_frequency(tokenized)
    shorter, longer = _build_signatures(token_sets, threshold, across_sides=False)
    skewed_keys = find_skewed_keys(shorter, "signature")
    if skewed_keys is None:
        return _verify_candidates(
            _generate_candidates(shorter, longer, threshold, None),
            token_sets,
            threshold,
        ).select("a", "b")

    hubs = (
        shorter.join(skewed_keys, "signature")
        .groupBy("signature")
        .agg(F.min("wording").alias("b"))
    )
    hub_candidates = lookup_join(
        shorter.unionByName(longer).select("signature", col("wording").alias("a")),
        hubs,
        ["signature"],
    )
    hub_edges = scratch_table(
        _verify_candidates(hub_candidates, token_sets, threshold).select("a", "b")
    )
    matched = scratch_table(
        hub_candidates.join(hub_edges, ["a", "b"])
        .selectExpr("signature", "a as wording")
        .distinct()
    )
    unmatched_shorter, unmatched_longer = (
        df.join(matched, matched.columns, "left_anti") for df in (shorter, longer)
    )
    matched_shorter = shorter.join(matched, matched.columns, "left_semi")
    candidates = _generate_candidates(
        unmatched_shorter,
        longer,
        threshold,
        find_skewed_keys(unmatched_shorter, "signature"),
    ).unionByName(
        _generate_candidates(matched_shorter, unmatched_longer, threshold, skewed_keys)
    )
    return (
        _verify_candidates(candidates, token_sets, threshold)
        .select("a", "b")
        .unionByName(hub_edges)
        .filter("a != b")
    )


def _sort_tokens_by_frequency(tokenized: DataFrame) -> DataFrame:
    token_sets = tokenized.select("wording", "side", "tokens").distinct()
    exploded = token_sets.select("wording", "side", explode("tokens").alias("token"))
    grouped = lookup_join(
        exploded, exploded.groupBy("token").count(), ["token"]
    ).groupBy("wording", "side")
    return scratch_table(
        grouped.agg(sort_array(collect_list(struct("count", "token"))).alias("tokens"))
    )


def _build_signatures(
    token_sets: DataFrame, threshold: Fraction, across_sides: bool
) -> tuple[DataFrame, DataFrame]:
    """Build each token set's signatures as the shorter member of a pair and as the longer member.

    A chain's length depends only on its tokens and the size of the shorter set, so the chain of a similar pair's
    first shared tokens is a signature of both. ``reach`` is the resulting upper bound on their overlap, and
    ``rest`` is a hash of the set's suffix from the start of the chain.
    """
    size = col("size")
    length = col("length")
    side = col("side")
    max_overlap = size - (col("position") - length)
    suffix_hash = md5(array_join(F.slice("tokens.token", "start", size), " "))
    is_rare = col("crowd") <= _MAX_BLOCK_SIZE
    min_overlap = _min_overlap_with_longer(size, threshold)
    length_limit = least(min_overlap, _chain_length_limit(size))
    min_length_limit = least(
        _min_overlap_with_longer(_min_match_size(size, threshold), threshold),
        _chain_length_limit(size),
    )

    chains = _build_prefix_chains(token_sets, threshold)
    as_shorter = chains.filter(
        ((length == length_limit) | ((length < length_limit) & is_rare))
        & (max_overlap >= min_overlap)
    )
    as_longer = chains.filter((length >= min_length_limit) | is_rare)

    def to_signatures(df: DataFrame, shorter_side: Column) -> DataFrame:
        signature = xxhash64("chain", shorter_side).alias("signature")
        return df.select(
            signature,
            "wording",
            "side",
            "size",
            max_overlap.alias("reach"),
            suffix_hash.alias("rest"),
        )

    return to_signatures(as_shorter, side), to_signatures(
        as_longer, ~side if across_sides else side
    )


def _build_prefix_chains(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Enumerate every ``chain`` of tokens that could start a set's overlap with a similar set.

    A chain spans ``start`` to ``position`` in the sorted tokens. ``crowd`` estimates how many sets contain it.
    """
    n_token_sets = token_sets.count()
    size = col("size")
    position = col("position")
    block_size = col("crowd")
    min_size = _min_match_size(size, threshold)
    first_token = element_at("tokens", col("start"))
    chains = (
        token_sets.withColumn("size", F.size("tokens"))
        .withColumn("start", explode(sequence(lit(1), size - min_size + 1)))
        .filter(first_token["count"] > 1)
        .withColumns({"length": lit(1), "position": col("start")})
        .withColumns(
            {
                "chain": xxhash64(first_token["token"]),
                "crowd": first_token["count"].cast("double"),
            }
        )
    )
    for length in range(2, _MAX_CHAIN_LENGTH + 1):
        should_extend = (
            (col("length") == length - 1)
            & (block_size > _MAX_BLOCK_SIZE)
            & (_chain_length_limit(min_size) >= length)
        )
        max_position = when(
            should_extend, least(size - min_size + length, size)
        ).otherwise(position)
        next_token = element_at("tokens", col("next"))
        updates = {
            "length": lit(length),
            "position": col("next"),
            "chain": xxhash64("chain", next_token["token"]),
            "crowd": block_size * next_token["count"] / n_token_sets,
        }
        chains = chains.withColumn(
            "next", explode(sequence(position, max_position))
        ).withColumns(
            {
                name: when(col("next") > position, value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
    return chains


def _min_match_size(size: Column, threshold: Fraction) -> Column:
    """Return the minimum size of a similar token set, which is also the minimum overlap."""
    return ceil(size * threshold.numerator / threshold.denominator).cast("int")


def _min_overlap_with_longer(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap with a similar token set of equal or greater size."""
    return ceil(
        size * (2 * threshold.numerator) / (threshold.numerator + threshold.denominator)
    )


def _chain_length_limit(size: Column) -> Column:
    """Return the maximum chain length, lower for larger sets because the chain count grows as a power of the size."""
    return when(size <= 20, _MAX_CHAIN_LENGTH).when(size <= 200, 2).otherwise(1)


def _deduplicate_signatures(
    signatures: DataFrame, target_texts: DataFrame
) -> DataFrame:
    deduplicated = first_per_group(
        signatures.join(target_texts, "wording"),
        ["signature", "size", "rest"],
        ["closest"],
    )
    return signatures.filter(~col("side")).unionByName(deduplicated.drop("closest"))


def _generate_candidates(
    shorter: DataFrame,
    longer: DataFrame,
    threshold: Fraction,
    skewed_keys: DataFrame | None,
) -> DataFrame:
    def alias_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "signature",
            f"wording as {alias}",
            f"size as size_{alias}",
            f"reach as reach_{alias}",
        )

    size_a = col("size_a")
    size_b = col("size_b")
    max_overlap = least("reach_a", "reach_b")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a") < col("b")))
    joined = tiled_join(
        alias_columns(shorter, "a"),
        alias_columns(longer, "b"),
        "signature",
        skewed_keys,
    )
    return joined.filter(
        is_ordered
        & _meets_threshold(max_overlap, size_a + size_b - max_overlap, threshold)
    ).select("a", "b")


def _verify_candidates(
    candidates: DataFrame, token_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct candidate pairs that meet the threshold. In cross-side pairs, ``b`` is the true side."""
    left = token_sets.select(
        col("wording").alias("a"), col("tokens.token").alias("tokens_a"), "side"
    )
    right = token_sets.select(
        col("wording").alias("b"), col("tokens.token").alias("tokens_b")
    )
    overlap = F.size(array_intersect("tokens_a", "tokens_b"))
    union_size = F.size("tokens_a") + F.size("tokens_b") - overlap
    pairs = candidates.select("a", "b").distinct().join(left, "a").join(right, "b")
    return pairs.filter(_meets_threshold(overlap, union_size, threshold)).select(
        when(col("side"), col("b")).otherwise(col("a")).alias("a"),
        when(col("side"), col("a")).otherwise(col("b")).alias("b"),
        (overlap / union_size).alias("similarity"),
    )


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= union_size * threshold.numerator
