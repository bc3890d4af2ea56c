"""Fixtures that provide small synthetic corpora."""

import random

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_rows, prose


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts (assigned ids 0, 1, ...) or (id, text) pairs."""

    def make_documents(texts, n_parts: int = 3):
        rows = [
            item if isinstance(item, tuple) else (index, item)
            for index, item in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(n_parts)

    return make_documents


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return the edge-case rows with extra columns whose names collide with the operators' own columns."""
    conflicting_columns = (
        "counts",
        "identified",
        "verdict",
        "text_hash",
        "key",
        "score",
        "node",
        "words",
        "a.b",
    )
    rows = [(*row, *conflicting_columns) for row in make_edge_case_rows()]
    return spark.createDataFrame(
        rows,
        DOCUMENTS_SCHEMA
        + "".join(f", `{name}` string" for name in conflicting_columns),
    )


@pytest.fixture
def some_prose():
    rng = random.Random(1)
    return lambda n_words, lang="en": prose(rng, n_words, lang)
