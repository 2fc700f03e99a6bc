from dataclasses import replace
from random import Random

from haulhouse.llm.language import (
    fit_language_filters,
    filter_known_languages,
    predict_language,
)
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, prose, to_string_array
from tests.support.compare import rows

SCHEMA = "doc_id long, text string, lang string"


def make_labeled_documents(rng, count):
    languages = ["aa", "aa", "aa", "bb"] * (count // 4)
    return [
        (doc_id, " ".join(prose(rng, 60, lang)), lang)
        for doc_id, lang in enumerate(languages)
    ]


def test_classifies_unseen_texts_and_marks_non_alphabetic_texts_undetermined(session):
    rng = Random(1)
    invalid_rows = [(None, None, "cc"), (900, "unlabelled text", None)]
    filters = fit_language_filters(
        make_dataframe(session, make_labeled_documents(rng, 80) + invalid_rows, SCHEMA)
    )
    assert filters.languages == ["aa", "bb"]

    held_out = make_labeled_documents(rng, 40) + [
        (99, " ".join(prose(rng, 200_000, "bb")).upper(), "bb")
    ]
    documents = make_dataframe(
        session, held_out + [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    predictions = rows(
        documents.select("text", "lang", predict_language(session, filters))
    )
    assert len(predictions) == len(held_out) + len(EDGE_CASE_ROWS)
    for text, lang, (lang_pred, score) in predictions:
        assert (lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert (lang_pred == lang and score > 0.5) if lang else 0 <= score < 0.2

    filtered = filter_known_languages(documents, filters)
    assert filtered.columns == documents.columns
    assert sorted(rows(filtered, "doc_id", "text", "lang")) == held_out


def test_false_positive_correction_removes_bias_toward_saturated_filter(session):
    rng = Random(2)
    # Random text has enough distinct n-grams to saturate a small filter.
    noise = [
        (500, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=3000)), "noise")
    ]
    filters = fit_language_filters(
        make_dataframe(session, [(1, "kaki kuta timo", "aa"), *noise], SCHEMA),
        slot_bits=14,
    )
    greek_text = "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω ", k=3000))
    texts = to_string_array(["kaki kuta timo " * 40 + greek_text, greek_text])

    corrected = filters.predict(texts)
    uncorrected = replace(
        filters, false_positive_rates=0 * filters.false_positive_rates
    ).predict(texts)
    assert (corrected["lang_pred"][0].as_py(), uncorrected["lang_pred"][0].as_py()) == (
        "aa",
        "noise",
    )
    assert corrected["score"][1] < 0.05 < 0.3 < uncorrected["score"][1]


def test_supports_more_than_eight_languages(session):
    labeled_rows = [
        (doc_id, f"{letter * 5} {letter * 3}", letter)
        for doc_id, letter in enumerate("abcdefghijk")
    ]
    filters = fit_language_filters(make_dataframe(session, labeled_rows, SCHEMA))
    assert filters.predict(to_string_array(["kkkk", "aaaa", "iiii"]))[
        "lang_pred"
    ].to_pylist() == ["k", "a", "i"]


def test_empty_training_set_predicts_undetermined(session):
    filters = fit_language_filters(make_dataframe(session, [], SCHEMA))
    assert rows(
        make_dataframe(session, [(1, "some text")]).select(
            predict_language(session, filters)
        )
    ) == [(("und", 0.0),)]
