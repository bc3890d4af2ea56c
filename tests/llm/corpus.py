"""Synthetic text generators and plain Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly wh".split(),
    "de": "sch ung ei ich keit pf tz ä ö ver ge zu ber".split(),
    "es": "ción ñ ado que ie rr ll os ez mente í ga ja".split(),
}
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, very long and unusual texts, and with null or duplicate ids."""
    rng = random.Random(2)
    duplicate_text = prose(rng, 80)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "One  ONE",
        "İKK ÉÉ éé",
        "a b c\x1cd\x85e",
        "\x00 \x00",
    ]
    texts += [
        "12 34 !?",
        "😀 日本語▁x é",
        " it's <|endoftext|> <s> ",
        "x" * 3_000,
        prose(rng, 30_000),
    ]
    texts += ["a b c\na b c\n\n \n \nA b c\r\na b c", "#*$%&|<> " * 60]
    return [
        *enumerate(texts),
        (20, duplicate_text),
        (20, duplicate_text),
        (20, prose(rng, 70)),
        (None, duplicate_text),
        (None, None),
    ]


def tokenize_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", (text or "").translate(_LOWER_ASCII if lower else {})
    )


def reference_components(
    n_rows: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each row as a set of row indices."""
    components = [{row} for row in range(n_rows)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)


def query_corpus_rows(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()
