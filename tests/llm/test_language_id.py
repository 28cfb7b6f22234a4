from itertools import product

import numpy as np
import pytest

from loanloom.llm import crf, queries
from loanloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from loanloom.llm.word_features import N_FEATURES
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    sorted_column_values,
    physical_plan,
    shared_data_path,
)

LABELLED_DOCS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(
            spark, [*with_edge_case_rows(LABELLED_DOCS), (500, "12", "digits")]
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    non_initial_positions = []
    start = 0
    for length in filter(None, lengths):
        paths = np.array(list(product(range(3), repeat=length)))
        emission_scores = scores[start + np.arange(length), paths].sum(axis=1)
        path_weights = np.exp(
            emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[start + np.arange(length), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
        non_initial_positions += range(start + 1, start := start + length)
    messages = crf.forward_backward(
        crf.compute_potentials(scores), lengths, transitions
    )
    assert messages.marginals() == pytest.approx(marginals, abs=1e-5)
    assert messages.expected_transitions(
        np.array(non_initial_positions)
    ) == pytest.approx(transition_counts, abs=1e-4)


def test_splits_multilingual_text_into_segments(spark, model):
    text = f"{generate_text(200, 30, 'aa')} 42 - {generate_text(201, 50, 'bb').upper()}, {generate_text(202, 20, 'cc')}!"
    prediction = identify_languages(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert (prediction.lang, prediction.n_words) == ("bb", 100)
    assert prediction.score == pytest.approx(0.5, abs=0.02)
    assert prediction.segments == [("aa", 0, 30), ("bb", 30, 80), ("cc", 80, 100)]


def test_learned_transitions_assign_surrounding_language_to_unknown_word(spark, model):
    transitions = model.weights[N_FEATURES:]
    assert (transitions.argmax(axis=1) == range(3)).all() and len(model.lexicon)
    texts = [
        f"{generate_text(300, 6, lang)} ω {generate_text(301, 6, lang)}"
        for lang in SYLLABLES
    ]
    predictions = identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert [row.segments for row in predictions.collect()] == [
        [(lang, 0, 13)] for lang in SYLLABLES
    ]


def test_handles_edge_case_rows_and_very_long_text(spark, model):
    long_text = f"{generate_text(0, 30_000, 'aa')} {generate_text(0, 70_000, 'cc')}"
    rows = with_edge_case_rows(
        [*(row[:2] for row in LABELLED_DOCS[:3]), (7, "́ ² 😀"), (8, long_text)]
    )
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert_same_rows(
        [(row.doc_id, row.lang != "und") for row in predictions],
        [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows],
    )
    assert all(
        0 < row.score <= 1 if row.lang in SYLLABLES else row.score == 0
        for row in predictions
    )
    assert [
        (row.lang, round(row.score, 2)) for row in predictions if row.doc_id == 8
    ] == [("cc", 0.7)]


def test_rejects_only_texts_without_dominant_language(spark, model):
    multilingual_text = " ".join(generate_text(5, 20, lang) for lang in SYLLABLES)
    docs = make_documents_df(
        spark,
        enumerate(
            [
                generate_text(400, 3),
                None,
                "123",
                multilingual_text,
                generate_text(401, 50, "cc"),
            ]
        ),
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and sorted_column_values(
        filtered_df, "doc_id"
    ) == [0, 4]
    assert physical_plan(filtered_df).count("languages_of(") == 1


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_documents_df(spark, [(1, "words"), (2, "")])
    untrained_model = fit_language_model(docs)
    assert sorted_column_values(identify_languages(docs, untrained_model), "lang") == [
        "und",
        "und",
    ]
    assert sorted_column_values(
        filter_by_language_score(docs, untrained_model), "doc_id"
    ) == [1]
    assert identify_languages(docs.limit(0), untrained_model).collect() == []


def test_sampling_and_training_ignore_doc_id_source_and_row_order(spark):
    renumbered_rows = [
        (-doc_id, text, lang, "elsewhere") for doc_id, text, lang in LABELLED_DOCS[::-1]
    ]
    first_model, second_model = (
        fit_language_model(make_documents_df(spark, rows), 10, 30, epochs=1)
        for rows in (LABELLED_DOCS, renumbered_rows)
    )
    assert np.array_equal(first_model.weights, second_model.weights)


def test_holdout_documents_are_excluded_from_training(spark):
    docs = make_documents_df(spark, LABELLED_DOCS).selectExpr(
        "doc_id", "text", f"if({queries.IS_HOLDOUT}, 'leaked', lang) AS lang"
    )
    assert queries.production_language_model(docs).languages == list(SYLLABLES)


def test_holdout_accuracy_on_sample_tables(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    predictions = queries.document_languages(
        spark, shared_data_path("sf0.01")
    ).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and len(is_correct) > 200
    assert sum(is_correct) >= 0.99 * len(is_correct)
