from collections import Counter
from random import Random

import numpy as np
import pytest

from haulhouse.llm.domains import fit_domain_classifier
from haulhouse.llm.mixing import (
    MixtureConfig,
    copies,
    compute_domain_totals,
    fit_rates,
    resample,
)
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, prose
from tests.support.compare import rows

LABEL_SCHEMA = "doc_id long, domain string"


def domain_of(doc_id):
    return ["prose", "prose", "prose", "legal", "tables"][doc_id % 5]


@pytest.fixture(scope="module")
def documents(session):
    rng, texts = Random(1), []
    for doc_id in range(400):
        words = prose(rng, rng.randint(20, 90)) + ["whereas"] * (
            domain_of(doc_id) == "legal"
        )
        texts.append(
            (doc_id, (" | " if domain_of(doc_id) == "tables" else " ").join(words))
        )
    return make_dataframe(session, texts + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def classifier(session, documents):
    edge_case_labels = [(None, "prose"), (5, None), (777, "unknown"), (0, "prose")]
    return fit_domain_classifier(
        documents,
        make_dataframe(
            session,
            [(n, domain_of(n)) for n in range(200)] + edge_case_labels,
            LABEL_SCHEMA,
        ),
    )


def test_predicts_domain_of_unlabeled_documents(documents, classifier):
    assert classifier.domains == ["legal", "prose", "tables"]
    held_out = rows(
        documents.filter("doc_id BETWEEN 200 AND 399").select(
            "doc_id", classifier.posteriors()
        )
    )
    assert all(sum(posteriors) == pytest.approx(1) for _, posteriors in held_out)
    assert (
        np.mean(
            [
                classifier.domains[np.argmax(posteriors)] == domain_of(doc_id)
                for doc_id, posteriors in held_out
            ]
        )
        > 0.95
    )


def test_classifier_retains_features_of_minority_subgroup(session):
    rng, texts = Random(2), []
    for doc_id in range(600):
        legal_terms = [f"clause{n}" for n in range(60)] if doc_id % 10 else ["gemäß"]
        texts.append(
            (
                doc_id,
                " ".join(
                    prose(rng, 30) + (prose(rng, 1) if doc_id % 2 else legal_terms)
                ),
            )
        )
    documents = make_dataframe(session, texts)
    labels = make_dataframe(
        session, [(n, "prose" if n % 2 else "legal") for n in range(400)], LABEL_SCHEMA
    )
    classifier = fit_domain_classifier(documents, labels)
    held_out = rows(
        documents.filter("doc_id >= 400").select("doc_id", classifier.posteriors())
    )
    assert {doc_id for doc_id, (legal_prob, _) in held_out if legal_prob > 0.5} == set(
        range(400, 600, 2)
    )


def test_expected_tokens_meet_targets_and_resampling_follows_rates(
    documents, classifier, encoder, plain_ids
):
    rates = fit_rates(
        documents,
        classifier,
        encoder,
        MixtureConfig({"legal": 4, "prose": 5, "tables": 1}, epochs=1.5),
    )
    token_counts, posteriors, fitted_rates = map(
        np.array, zip(*rows(rates, "n_tokens", "posteriors", "rate"))
    )
    assert token_counts.sum() == sum(
        len(plain_ids(text)) for text, in rows(documents, "text")
    )
    assert (
        fitted_rates * token_counts
    ) @ posteriors / token_counts.sum() == pytest.approx([0.6, 0.75, 0.15], rel=2e-3)
    assert 0 <= fitted_rates.min() and fitted_rates.max() <= 4

    for _, _, expected_tokens, sampled_tokens in rows(
        compute_domain_totals(rates, classifier.domains)
    ):
        assert sampled_tokens == pytest.approx(expected_tokens, rel=0.2)
    resampled = resample(documents, rates)
    expected_counts = Counter()
    for doc_id, rate, count in rows(rates.select("doc_id", "rate", copies())):
        assert abs(count - rate) < 1
        expected_counts[doc_id] += count
    assert resampled.columns == documents.columns
    assert Counter(doc_id for doc_id, in rows(resampled, "doc_id")) == +expected_counts


def test_infeasible_target_returns_closest_mixture_and_warns(
    documents, classifier, encoder, caplog
):
    rates = fit_rates(
        documents,
        classifier,
        encoder,
        MixtureConfig({"tables": 1}, max_rate=2),
        max_steps=8,
    )
    fitted_rates = dict(
        rows(rates.filter("doc_id BETWEEN 0 AND 399"), "doc_id", "rate")
    )
    assert all(
        rate == 2 if domain_of(doc_id) == "tables" else rate <= 0.3
        for doc_id, rate in fitted_rates.items()
    )
    assert "reaches" in caplog.text


def test_rates_default_to_one_without_labels(session, encoder):
    documents = make_dataframe(session, EDGE_CASE_ROWS)
    classifier = fit_domain_classifier(
        documents, make_dataframe(session, [], LABEL_SCHEMA)
    )
    assert rows(
        fit_rates(documents, classifier, encoder, MixtureConfig({"prose": 1})), "rate"
    ) == [(1.0,)] * len(EDGE_CASE_ROWS)


def test_empty_corpus_returns_no_rates(session, classifier, encoder):
    assert (
        fit_rates(
            make_dataframe(session, []),
            classifier,
            encoder,
            MixtureConfig({"prose": 1}),
        ).collect()
        == []
    )
