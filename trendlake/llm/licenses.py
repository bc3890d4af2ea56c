"""Finding licence notices with a positional index of their rarest words, in built-in functions only.

One pass counts in how many documents each licence word occurs. The index then lists, for the words
of highest IDF in each template, the template and the word's place in it. In a second pass every
indexed word of a file votes for the place at which its template would start. Where two votes agree,
the template is laid over the text: its key phrases must stand there unchanged, and most of its IDF
weight must be matched. Both passes work within rows, so no text is shuffled.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column, with_pushdown_barrier
from trendlake.llm.license_templates import TEMPLATES, LicenseTemplate

# Words are runs of lower-case letters, digits and anything beyond ASCII. Java matches this class
# four times as fast as the same one written as a negation.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# A template is indexed by this many of its words, of which two must agree.
INDEXED_WORDS = 4

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_SCHEMA = "label string, is_base boolean, terms array<struct<word string, weight double, is_key boolean>>"


def _tokenize(wording: str) -> list[str]:
    return re.findall(WORD_PATTERN, wording.translate(_LOWER_ASCII))


def _words(text: Column) -> Column:
    lowered = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _key_word_positions(template: LicenseTemplate) -> set[int]:
    words, places = _tokenize(template.wording), set()
    for key in map(_tokenize, template.key_phrases):
        starts = [
            start
            for start in range(len(words))
            if words[start : start + len(key)] == key
        ]
        if not starts:
            raise ValueError(
                f"The key phrase {key} is not part of the template for {template.label}"
            )
        places.update(range(starts[0], starts[0] + len(key)))
    return places


def compute_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate], text_column: str = "text"
) -> dict[str, float]:
    """The inverse document frequency, over all of `docs`, of each word of the templates."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.wording)}
    )
    present = F.array_intersect(_words(column(text_column)), F.lit(vocabulary))
    # The empty string, which is no word, stands for the document itself.
    occurring = docs.select(F.explode(F.array_append(present, "")).alias("word"))
    counts = dict(occurring.groupBy("word").count().collect())
    return {
        word: math.log((counts.get("", 0) + 2) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[int]]:
    """By word, what to add to `place * len(templates)` to get `start * len(templates) + template`."""
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        words = _tokenize(template.wording)
        if not words:
            raise ValueError(f"The template for {template.label} has no words")
        rarest = sorted(range(len(words)), key=lambda place: -idf[words[place]])[
            :INDEXED_WORDS
        ]
        # A template of one word agrees with itself.
        for place in rarest * 2 if len(words) == 1 else rarest:
            postings[words[place]].append(number - place * len(templates))
    return postings


def _json_literal(value: object, ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _template_table(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    def terms(template: LicenseTemplate) -> list[dict]:
        keys = _key_word_positions(template)
        words = enumerate(_tokenize(template.wording))
        return [
            {"word": word, "weight": idf[word], "is_key": place in keys}
            for place, word in words
        ]

    rows = [
        {"label": each.label, "is_base": each.is_base, "terms": terms(each)}
        for each in templates
    ]
    return _json_literal(rows, f"array<struct<{_TEMPLATE_SCHEMA}>>")


def _alignment_votes(
    words: Column, postings: Mapping[str, list[int]], n_templates: int
) -> Column:
    """One sorted number per indexed word and template; equal ones agree on a template and start."""
    index = _json_literal(postings, "map<string, array<bigint>>")

    def votes_of(word: Column, place: Column) -> Column:
        shifted = F.transform(
            index[word], lambda posting: posting + place.cast("long") * n_templates
        )
        return F.when(word.isin(list(postings)), shifted)

    return F.sort_array(F.flatten(F.array_compact(F.transform(words, votes_of))))


def _candidate_alignments(votes: Column) -> Column:
    return F.array_distinct(
        F.filter(
            votes, lambda vote, place: (vote >= 0) & (vote == F.get(votes, place + 1))
        )
    )


def _score_alignment(
    words: Column, table: Column, n_templates: int, candidate: Column
) -> Column:
    """How well a candidate's template matches the words at its start."""
    template = F.get(table, (candidate % n_templates).cast("int"))
    start = F.call_function("div", candidate, F.lit(n_templates))
    terms = template["terms"]

    def stands(term: Column, place: Column) -> Column:
        return term["word"].eqNullSafe(F.get(words, (start + place).cast("int")))

    def weight(some_terms: Column) -> Column:
        return F.aggregate(
            some_terms, F.lit(0.0), lambda total, term: total + term["weight"]
        )

    missing_keys = F.filter(
        terms, lambda term, place: term["is_key"] & ~stands(term, place)
    )
    return F.struct(
        start.alias("start"),
        template["label"].alias("label"),
        template["is_base"].alias("is_base"),
        F.when(
            F.size(missing_keys) == 0, weight(F.filter(terms, stands)) / weight(terms)
        ).alias("coverage"),
    )


def _join_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row, with the notices that its whole text holds.

    `matches` lists each notice's `start` (in words from 0), `label` and `coverage`, the share of
    its IDF weight that was matched. `labels` joins their labels and `score` is the best coverage.
    `n_base`, `first_word`, `last_word` and `base_labels` describe the matches of base phrases.
    Words of a notice may be replaced, but not added or left out.

    A null or empty text has no words, empty labels, null places and the score 0. Ids may be null or
    repeat, other columns are ignored, and no rows give no rows.
    """
    idf = compute_word_idf(docs, templates, text_column)
    table = _template_table(templates, idf)
    n_templates = len(templates)
    words = F.col("words")
    laid_over = F.transform(
        _candidate_alignments(F.col("votes")),
        lambda found: _score_alignment(words, table, n_templates, found),
    )
    matches = F.filter(laid_over, lambda match: match["coverage"] >= min_coverage)
    base = F.filter("matches", lambda match: match["is_base"])
    return (
        docs.select(
            column(id_column).alias("doc_id"),
            with_pushdown_barrier(_words(column(text_column))).alias("words"),
        )
        .withColumn(
            "votes",
            with_pushdown_barrier(
                _alignment_votes(
                    words, _build_inverted_index(templates, idf), n_templates
                )
            ),
        )
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            with_pushdown_barrier(matches).alias("matches"),
        )
        .select(
            "doc_id",
            "n_words",
            F.size(base).cast("long").alias("n_base"),
            F.array_min(base["start"]).alias("first_word"),
            F.array_max(base["start"]).alias("last_word"),
            _join_labels(base).alias("base_labels"),
            _join_labels(F.col("matches")).alias("labels"),
            F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
            "matches",
        )
    )
