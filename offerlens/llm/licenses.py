"""Detect the licence of every file in a set of source trees, using only built-in Spark functions.

Licence files and licence headers are matched to templates by the cosine similarity of their sparse TF-IDF vectors.
A file that declares no licence inherits one from the nearest enclosing directory that has a licence file.
"""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from offerlens.functions.text import strip
from offerlens.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)
from offerlens.operators.joins import lookup_join, materialize_join_side
from offerlens.scratch import scratch_table

# Assigned to a licence file that matches no template. It is inherited too, since an ancestor's licence does not apply.
UNKNOWN_LICENSE = "NOASSERTION"

# Licence file names, and cue keywords that indicate a notice regardless of the templates.
_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+)?(\.(lesser|md|rst|txt))?$"
)
_LICENSE_CUES = [
    "licen",
    "copyright",
    "rights",
    "permi",
    "distribut",
    "warrant",
    "public domain",
    "creative commons",
    "gpl",
]
# Words that are common in notices but do not identify a specific licence.
_STOP_WORDS = (
    "a an and are as available code distributed file identifier is it its licence licenced license licensed "
    "licenseref of or program project released software spdx terms the this to under v version work"
).split()
# Length of the template word n-grams that are also used as cues.
_CUE_WORDS = 3

# A block is a sequence of consecutive comments, or of consecutive non-blank, non-comment lines.
_COMMENT_START = r'(?:/\*|<!--|"""|//|#|--|;|%)'
_COMMENT = (
    rf'(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z)|{_COMMENT_START}).*+'
)
_BLOCK = (
    rf"(?d){_COMMENT}(?:\n\h*+{_COMMENT})*+|\S.*+(?:\n\h*+(?!{_COMMENT_START})\S.*+)*+"
)
# Split notices into blocks, blocks into paragraphs, paragraphs into sentences, and sentences into lines.
_PASSAGE_SPLITTERS = (
    lambda notice: regexp_extract_all(notice, lit(_BLOCK), 0),
    lambda block: split(block, r"\n[^\p{L}\p{N}\n]*+\n"),
    lambda paragraph: split(paragraph, r"(?<=[.!?])\s[\s#*/;%-]*+(?=\p{Lu})"),
    lambda sentence: split(sentence, r"\n"),
)
# Placeholder for a block without a cue, which marks the end of a notice.
_SEPARATOR = "\0"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return each file's ``doc_id``, ``repo`` and ``path`` with its applicable licence, detected from ``text``.

    ``license`` and ``similarity`` come from ``license_path``. ``origin`` is license_file, header or inherited; all four
    are null if no licence applies. ``templates`` are (identifier, text) pairs and default to the standard templates.

    Cues are generic licensing keywords and word trigrams from the templates. They only locate notices, anywhere in a
    text of any length. A notice is a sequence of whole comment blocks or paragraphs that each contain a cue, and a
    header is all notices in a text. A licence file or header is first matched as a whole. The fallback is the first
    match in reading order, trying each notice, block, paragraph or sentence before its parts, down to lines. Similarity
    ties are broken by identifier. If a directory has several licence files, the most similar one is inherited.

    A null or empty text declares no licence. A file with a null ``repo`` or ``path`` neither inherits nor propagates
    one. Duplicate rows and rows with null ids are preserved. Empty input returns an empty DataFrame.
    """
    templates = templates or build_standard_templates()
    parsed_files = scratch_table(_with_passages(files, _build_cue_pattern(templates)))
    distinct_notices = (
        parsed_files.filter(size("passages") > 0)
        .select("notice", "passages")
        .distinct()
    )
    passages = scratch_table(
        distinct_notices.select(
            "notice", posexplode("passages").alias("place", "passage")
        )
    )
    matches = match_templates(passages.select("passage").distinct(), templates)
    matched = lookup_join(
        passages, matches.filter(col("similarity") >= min_similarity), ["passage"]
    )
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED, "place", "license", "similarity"
    )
    by_notice = matched.groupBy("notice").agg(F.min(sort_key).alias("best"))
    declared = parsed_files.join(
        materialize_join_side(
            by_notice.select("notice", "best.license", "best.similarity")
        ),
        "notice",
        "left",
    )
    declared = declared.withColumn(
        "license", coalesce("license", when(col("is_license_file"), UNKNOWN_LICENSE))
    )

    origin = (
        when(col("is_license_file"), "license_file").otherwise("header").alias("origin")
    )
    own_license = struct(
        "license", "similarity", origin, col("path").alias("license_path")
    )
    inherited = _resolve_inherited_licenses(declared)
    resolved = lookup_join(
        declared.withColumn("own", own_license),
        inherited,
        ["repo", "directory"],
        "left",
    )
    resolved = resolved.withColumn(
        "found",
        when(col("license").isNotNull(), col("own")).otherwise(col("inherited")),
    )
    return resolved.select("doc_id", "repo", "path", "found.*")


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the ``license`` and cosine ``similarity`` of the best-matching template for each distinct ``passage``.

    Terms are word unigrams and bigrams, with document frequencies computed over all passages and templates. Vectors
    are stored as (term, weight) rows, so a passage is only compared with templates that share a term with it.
    """
    template_array = arrays_zip(
        *(lit(list(column)) for column in zip(*sorted(set(templates))))
    )
    templates_df = passages.sparkSession.range(1, numPartitions=1).select(
        inline(template_array).alias("license", "passage")
    )
    texts = templates_df.unionByName(passages, allowMissingColumns=True)
    # Use a numeric surrogate key, since it is shuffled with every term. Materialize it so that it stays stable.
    texts = scratch_table(texts.withColumn("key", monotonically_increasing_id()))
    # Repartition before exploding: a text is smaller than its terms, which can then be counted within the partition.
    terms = _explode_terms(texts.repartition("key"))
    term_counts = scratch_table(
        terms.groupBy("license", "key", "term").agg(count("*").alias("n_uses"))
    )
    n_texts = term_counts.select("key").distinct().count()
    idf = (1 + log((1 + n_texts) / (1 + count("*")))).alias("idf")
    idf_by_term = term_counts.groupBy("term").agg(
        idf, bool_or(col("license").isNotNull()).alias("in_template")
    )
    weighted = lookup_join(term_counts, idf_by_term, ["term"]).withColumn(
        "weight", (1 + log("n_uses")) * col("idf")
    )

    # All terms contribute to a vector's norm, but only template terms contribute to a dot product. Collect those into
    # one row so that they can be normalised without another join.
    norm = sqrt(F.sum(col("weight") ** 2)).alias("norm")
    shared_terms = collect_list(
        when(col("in_template"), struct("term", "weight"))
    ).alias("entries")
    vectors = weighted.groupBy("license", "key").agg(shared_terms, norm)
    entries = vectors.select("license", "key", "norm", inline("entries"))
    entries = scratch_table(
        entries.select(
            "license", "key", "term", (col("weight") / col("norm")).alias("weight")
        )
    )
    template_entries = entries.filter(col("license").isNotNull()).toDF(
        "license", "template", "term", "template_weight"
    )
    # The templates were passed as an argument, so they fit in memory and are safe to broadcast.
    products = (
        entries.filter(col("license").isNull())
        .drop("license")
        .join(broadcast(template_entries), "term")
    )
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 9).alias(
        "similarity"
    )
    similarities = products.groupBy("key", "license", "template").agg(cosine)
    best_matches = similarities.groupBy("key").agg(
        F.min(struct(-col("similarity"), "license", "similarity")).alias("best")
    )
    query_passages = texts.filter(col("license").isNull())
    return query_passages.join(best_matches, "key").select(
        "passage", "best.license", "best.similarity"
    )


def _build_cue_pattern(templates: Sequence[tuple[str, str]]) -> str:
    """Build a regex that matches ``_LICENSE_CUES`` and template phrases, ignoring line wrapping and punctuation."""
    phrases = set()
    for _, text in templates:
        words = re.findall(r"[^\W_]+", re.sub(r"(?<=[0-9])\.0\b", "", text.lower()))
        if len(words) == 1:
            # Require context, since a bare name like "MIT" usually does not refer to a licence.
            phrases |= {f"under {words[0]}", f"under the {words[0]}"}
        elif words:
            starts = range(max(len(words) - _CUE_WORDS, 0) + 1)
            phrases |= {" ".join(words[start : start + _CUE_WORDS]) for start in starts}
    return rf"(?i){_build_trie_pattern(sorted(_LICENSE_CUES))}|(?<![\p{{L}}\p{{N}}])(?u:{_build_trie_pattern(sorted(phrases))})"


def _build_trie_pattern(phrases: Sequence[str]) -> str:
    """Build a trie regex from sorted phrases. Common prefixes are matched once, so extra phrases add little cost."""
    if "" in phrases:
        return ""
    branches = [
        (r"[^\p{L}\p{N}]++" if first_char == " " else first_char)
        + _build_trie_pattern([phrase[1:] for phrase in group])
        for first_char, group in groupby(phrases, key=lambda phrase: phrase[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _expand_passages(passages: Column, cue_pattern: str, level: int = 0) -> Column:
    """Recursively split passages, returning every passage and sub-passage that contains a cue, in pre-order."""
    candidates = F.filter(passages, lambda passage: passage.rlike(cue_pattern))
    if level == len(_PASSAGE_SPLITTERS):
        return candidates

    def expand_passage(passage: Column) -> Column:
        return concat(
            array(passage),
            _expand_passages(
                _PASSAGE_SPLITTERS[level](passage), cue_pattern, level + 1
            ),
        )

    return flatten(transform(candidates, expand_passage))


def _with_passages(files: DataFrame, cue_pattern: str) -> DataFrame:
    """Replace each text with its candidate ``passages`` and their digest, ``notice``, which is used as a join key."""
    text = coalesce("text", lit(""))
    blocks = col("blocks")
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    cue_blocks = transform(
        regexp_extract_all(text, lit(_BLOCK), 0),
        lambda block: when(block.rlike(cue_pattern), block),
    )
    full_passage = when(is_license_file, text).otherwise(array_join(blocks, "\n\n"))
    notices = split(array_join(blocks, "\n\n", _SEPARATOR), _SEPARATOR)
    passages = transform(
        concat(array(full_passage), _expand_passages(notices, cue_pattern)), strip
    )
    directory_parts = F.filter(
        split(regexp_replace("path", r"[^/]*\z", ""), "/"),
        lambda name: ~name.isin("", "."),
    )
    return (
        files.select("doc_id", "repo", "path", "text", cue_blocks.alias("blocks"))
        .withColumn("passages", array_remove(array_distinct(passages), ""))
        .select(
            "doc_id",
            "repo",
            "path",
            directory_parts.alias("directory"),
            is_license_file.alias("is_license_file"),
            "passages",
            when(size("passages") > 0, unhex(sha2(to_json("passages"), 256))).alias(
                "notice"
            ),
        )
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Explode each text into one (``license``, ``key``, ``term``) row per word unigram and bigram."""
    # Strip years, which do not distinguish licences, and normalise versions so that "v2.0" equals "2".
    cleaned = regexp_replace(
        lower("passage"), r"\b[0-9]{4}\b|v(?=[0-9])|(?<=[0-9])\.0\b", " "
    )
    tokens = regexp_extract_all(cleaned, lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0)
    with_words = texts.withColumn(
        "words", F.filter(tokens, lambda word: ~word.isin(_STOP_WORDS))
    )
    words = col("words")
    n_bigrams = greatest(size("words") - 1, lit(0))
    # The lambda must not reference ``words``: Spark may inline that column and re-tokenize the text once per word.
    bigrams = zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )
    return with_words.select(
        "license", "key", explode(concat(words, bigrams)).alias("term")
    )


def _resolve_inherited_licenses(declared: DataFrame) -> DataFrame:
    """Resolve the ``inherited`` licence of each ``repo`` and ``directory`` from the nearest licence file in or above it.

    Directories, not files, are joined with their ancestors, so the cost per file does not grow with its depth.
    """
    candidate = struct(
        "license",
        "similarity",
        lit("inherited").alias("origin"),
        col("path").alias("license_path"),
    )
    by_directory = declared.filter("is_license_file").groupBy(
        "repo", col("directory").alias("ancestor")
    )
    directory_licenses = by_directory.agg(
        F.min(struct(-coalesce("similarity", lit(0)), candidate.alias("offer"))).alias(
            "best"
        )
    )
    directory = col("directory")
    ancestors = transform(
        sequence(lit(0), size(directory)), lambda depth: F.slice(directory, 1, depth)
    )
    directories = declared.select("repo", directory).dropna().distinct()
    ancestor_licenses = lookup_join(
        directories.withColumn("ancestor", explode(ancestors)),
        directory_licenses,
        ["repo", "ancestor"],
    )
    return ancestor_licenses.groupBy("repo", "directory").agg(
        max_by("best.offer", size("ancestor")).alias("inherited")
    )
