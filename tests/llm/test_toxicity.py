"""Test fuzzy matching against edit distance and the model on held-out data. Insults are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from policylake.llm import toxicity
from policylake.llm.abuse import Lexicon, TokenizedTexts
from policylake.llm.fuzzy_lexicon import FuzzyMatcher, allowed_edits
from tests.llm.support import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    frame,
    generate_text,
    records,
    words,
)
from tests.support.tables import read_rows

INSULTS = ("nitwit", "blockhead", "loser")
LEXICON = Lexicon(INSULTS, ((1.0, 0.5, 0.25),) * 3, frozenset({"lower"}))


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for b, diagonal, up in zip(right, prev_row, prev_row[1:]):
            row.append(min(diagonal + (a != b), up + 1, row[-1] + 1))
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11)),
    st.lists(st.text("aéx", max_size=12)),
)
def test_fuzzy_matcher_finds_nearest_term_within_allowed_edits(terms, queries):
    matcher = FuzzyMatcher(terms)
    for word in queries + [term[1:] + "x" for term in terms]:
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        matches = [
            (edits, i) for edits, i in distances if edits <= allowed_edits(terms[i])
        ]
        assert matcher.nearest(word) == min(matches, default=None)


def test_matches_are_weighted_by_spelling_and_context():
    expected = {
        "what a NITWIT!!": 1,
        "nitwit,loser—blockhead": 3,
        "n1twit and nit*it": 1,
        "blokheadd": 0.25,
        "a lower price": 0,
        "you nitwit": 1.5,
        "they said": 0,
        "nitwit": 1,
        'an open "quote': 0,
        'nitwit" here': 1,
        '"a" nitwit "b"': 1,
        "": 0,
    }
    assert list(TokenizedTexts(pa.array(list(expected))).abuse(LEXICON)) == list(
        expected.values()
    )
    quotations = [
        'the "big nitwit" remark',
        "le « nitwit » là",
        "the word nitwit is rude",
    ]
    assert all(
        0 < score < 0.25
        for score in TokenizedTexts(pa.array(quotations)).abuse(LEXICON)
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng, rows = random.Random(0), []
    for i in range(400):
        tokens = words(generate_text(i, rng.randint(10, 80)) + " lower")
        for insult in rng.choices(INSULTS, k=2 * (i % 4 == 0)):
            tokens.insert(rng.randrange(len(tokens)), insult)
        rows.append(make_document(100 + i, " ".join(tokens)))
    labels = [{"doc_id": 100 + i, "toxic": int(i % 4 == 0)} for i in range(400)]
    labels += [
        labels[0],
        {"doc_id": 5, "toxic": None},
        {"doc_id": -5, "toxic": 0},
        {"toxic": 1},
    ]
    return toxicity.fit_toxicity(
        frame(spark, EDGE_CASE_DOCUMENTS + rows), frame(spark, labels, "labels")
    )


def test_learned_lexicon_flags_misspellings_but_not_quotations(model):
    assert (
        set(model.lexicon.terms[:3]) == set(INSULTS)
        and "lower" in model.lexicon.innocent
    )
    suffixes = [
        "you n1twit, you blockheadd",
        'they said "nitwit" and "loser"',
        "lower and lower",
    ]
    scores = model.scores(
        pa.array([f"{generate_text('new', 30)} {suffix}" for suffix in suffixes])
    )
    assert list(scores >= 0.5) == [True, False, False]


def test_scores_edge_cases_and_drops_only_toxic_documents(spark, model):
    docs_df = frame(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            make_document(9, generate_text("late", 20_000) + " nitwit" * 40),
        ],
    )
    scores = records(toxicity.score_toxicity(docs_df, model), "doc_id")
    null_score, empty_score, *other_scores = (row["score"] for row in scores)
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in (empty_score, *other_scores)
    )
    filtered_df = toxicity.drop_toxic_documents(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert records(filtered_df, "doc_id") == records(
        frame(spark, DOCUMENTS_WITH_IDS), "doc_id"
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    training_ids = {
        row.doc_id for row in toxicity.read_training_labels(spark, large_dir).collect()
    }
    assert training_ids == labels.keys() - held_out_ids

    scored = toxicity.run_toxicity(spark, large_dir).collect()
    labeled_rows = [row for row in scored if row.doc_id in labels]
    assert {row.doc_id for row in labeled_rows if row.held_out} == held_out_ids
    flagged = {row.doc_id for row in labeled_rows if row.held_out and row.predicted}
    toxic = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    assert len(flagged & toxic) > 0.9 * len(toxic) and len(
        flagged & toxic
    ) > 0.95 * len(flagged)


def test_empty_training_set_predicts_non_toxic_and_empty_input_returns_no_rows(spark):
    empty_model = toxicity.fit_toxicity(frame(spark, []), frame(spark, [], "labels"))
    assert empty_model.scores(pa.array(["nitwit"]))[0] < 0.5
    assert toxicity.score_toxicity(frame(spark, []), empty_model).isEmpty()
