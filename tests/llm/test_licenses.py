"""Tests for license scanning, using notices embedded in synthetic texts."""

import math
import random
import re
from itertools import product

import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import make_edge_case_rows
from trendlake.llm.license_templates import (
    TEMPLATES,
    LicenseTemplate,
    exact_phrase_template,
)
from trendlake.llm.licenses import scan_licenses, compute_word_idf

MIT_GRANT_TEXT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"


def run_license_scan(docs_df, *args):
    return collect_rows(scan_licenses(docs_df, *args).orderBy("doc_id"))


def test_base_phrases_are_matched_at_any_position(documents):
    cases = {
        "Under the MIT-License": (4, 1, 0, 0, "mit"),
        "x CC BY-NC 4.0; cc_by_nc, Apache License,\nVersion 2.0": (
            14,
            3,
            1,
            9,
            "apache-2,cc-by-nc",
        ),
        "cc cc by by nc the mit license": (8, 0, None, None, ""),
        "under the mit licenses under the MİT license under the mit license": (
            11,
            0,
            None,
            None,
            "",
        ),
        "mit license " * 5_000 + "cc by nc": (10_003, 1, 10_000, 10_000, "cc-by-nc"),
    }
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert [
        tuple(row[column] for column in columns)
        for row in run_license_scan(documents(cases))
    ] == list(cases.values())


def test_every_template_matches_its_own_wording(documents):
    for template, row in zip(
        TEMPLATES,
        run_license_scan(documents([f"a b {t.wording} c" for t in TEMPLATES])),
    ):
        assert {
            "start": 2,
            "label": template.label,
            "is_base": template.is_base,
            "coverage": 1.0,
        } in row["matches"]


def test_match_tolerates_changed_word_but_requires_key_phrases(documents):
    texts = [
        MIT_GRANT_TEXT.replace("person", "party"),
        MIT_GRANT_TEXT.replace("free of", "at a"),
        "free of charge to any",
        f"{MIT_GRANT_TEXT} cc by nc",
    ]
    changed_word, changed_phrase, fragment, two_licenses = run_license_scan(
        documents(texts)
    )
    assert (
        changed_word["labels"] == "mit"
        and 0.8 <= changed_word["score"] < 1
        and changed_word["n_base"] == 0
    )
    assert (changed_phrase["labels"], changed_phrase["score"], fragment["labels"]) == (
        "",
        0.0,
        "",
    )
    assert (two_licenses["labels"], two_licenses["base_labels"]) == (
        "cc-by-nc,mit",
        "cc-by-nc",
    )


def test_labels_and_scores_match_brute_force_sliding_window(documents):
    rng = random.Random(1)

    def perturb_wording(template: LicenseTemplate) -> str:
        return " ".join(
            rng.choice([word] * 15 + ["other"]) for word in template.wording.split()
        )

    texts = [
        " and ".join(map(perturb_wording, rng.sample(TEMPLATES, 2))) for _ in range(300)
    ]
    tokenized_texts = [re.findall("[a-z0-9]+", text) for text in texts]
    vocabulary = {word for template in TEMPLATES for word in template.wording.split()}
    idf = {
        word: math.log(302 / (sum(word in words for words in tokenized_texts) + 1))
        for word in vocabulary
    }
    for words, row in zip(
        tokenized_texts, run_license_scan(documents(texts)), strict=True
    ):
        matches = []
        for template, start in product(TEMPLATES, range(len(words))):
            terms = template.wording.split()
            aligned_terms = [
                term if term == word else "?"
                for term, word in zip(terms, words[start:])
            ]
            coverage = sum(idf.get(term, 0) for term in aligned_terms) / sum(
                map(idf.get, terms)
            )
            if coverage >= 0.8 and all(
                phrase in " ".join(aligned_terms) for phrase in template.key_phrases
            ):
                matches.append((coverage, template.label))
        assert row["labels"] == ",".join(sorted({label for _, label in matches}))
        assert row["score"] == pytest.approx(max(matches, default=[0])[0])


def test_custom_templates_are_weighted_by_corpus_idf(documents):
    docs_df = documents(["the end", "the wtfpl", "the"])
    templates = [
        exact_phrase_template("own", "The WTFPL"),
        exact_phrase_template("short", "end"),
    ]
    idf = compute_word_idf(docs_df, templates)
    assert idf["wtfpl"] > idf["the"] > 0
    assert [row["labels"] for row in run_license_scan(docs_df, templates)] == [
        "short",
        "own",
        "",
    ]
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(docs_df, [LicenseTemplate("own", "some words", ("others",))])


def test_edge_case_rows_and_empty_input_have_no_matches(odd_documents, documents):
    rows = run_license_scan(odd_documents)
    assert len(rows) == len(make_edge_case_rows())
    assert {
        (row["n_base"], row["first_word"], row["labels"], row["score"]) for row in rows
    } == {(0, None, "", 0.0)}
    assert run_license_scan(documents([])) == []


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, sample_data):
    scan_df = scan_licenses(
        spark.read.parquet(f"{sample_data('sf0.001')}/documents.parquet")
    )
    plan = scan_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1
