"""Small test corpora. All texts are synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from offerlens.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "a anchor bucket cell chunks component_id content_hash count digest fingerprint host ids is_toxic kept keep_id "
    "kind length license lines lot n_rows node offset part paths piece ready recipe record row_key score sequence_id "
    "shard slot start threshold tile"
).split()

_SYLLABLES = "ba de fi go ku la mé no pü ra si to vu wa ze".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences and lines of random pseudo-words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0] for word in words
    ).strip()


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank and very long texts, exact and near duplicates, and duplicate rows and ids."""
    shared_text = prose(1, 400)
    long_text = prose(2, 40_000)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "x",
            "One two",
            "ONE  two",
            "One two.",
            "a b c d",
            "a b c d a b c d",
            "ÄB äb",
        ),
        *(
            "it's <|endoftext|> 'll do,'s",
            "日本語のテキスト 🙂🙂 é́ x  y \nz",
            "ab" * 3000,
            " " * 2000,
            "\x00.",
        ),
        *(
            shared_text,
            shared_text,
            shared_text + " more",
            f"{prose(3, 50)} {shared_text}",
            long_text,
            long_text[:-1] + "!",
        ),
        *(prose(seed, 20 * seed) for seed in range(4, 20)),
    ]
    rows = [(3 * i - 10, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[4],
        rows[15],
        (rows[5][0], "another text, same id"),
        (None, "no id"),
        (None, "x"),
        (2**62, ""),
    ]


def with_conflicting_columns(df):
    """Add a dummy column for each name in ``CONFLICTING_COLUMNS`` that the DataFrame does not already have."""
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows, n_partitions: int = 2):
    """Build a DataFrame with conflicting columns from (id, text) pairs. Every fourth row has a null language."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [["en", "de", "en", None][i % 4] for i in range(len(rows))], pa.string()
        ),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).coalesce(n_partitions)
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load the named tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids that the ``tokenizers`` library produces for the whole text."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed: bytes) -> list[int]:
    """Decode token ids from a packed binary value."""
    return np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()


def min_component_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the smallest id in each row's connected component, given an adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while ((expanded := reachable @ reachable) != reachable).any():
        reachable = expanded
    return [
        min((ids[i] for i in np.flatnonzero(mask) if ids[i] is not None), default=None)
        for mask in reachable
    ]
