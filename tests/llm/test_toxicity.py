"""Tests for the linear-chain CRF against brute force, and the tagger on synthetic toxic text."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from swimmable.llm import crf, words
from swimmable.llm.crf import ChainCrf, Examples, forward_backward, tagged_features
from swimmable.llm.toxicity import ToxicityTagger
from swimmable.llm.words import TokenizedTexts
from swimmable.sources.folders import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate,
    generate_text,
    with_conflicting_columns,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["blarg", "zwibble", "Grömp"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    tokens = generate_text(seed, 60).split()
    for _ in range(2):
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def tagger(spark) -> ToxicityTagger:
    near_duplicates = [f"{insulting(0)} rare harmless bystander {n}" for n in range(25)]
    texts = [
        *map(insulting, range(90)),
        *near_duplicates,
        *(generate_text(n, 60) for n in range(200, 500)),
        None,
    ]
    labels = [(n, int(n < 115)) for n in range(len(texts))]
    edge_case_labels = [(None, 1), (200, None), (201, 7), (3, 0), (3, 1), (9_999, 1)]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "id toxic number spans label"
    )
    return ToxicityTagger.fit_to_labels(
        docs, make_labels_df(spark, labels + edge_case_labels)
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-12, 12), st.floats(-6, 6)), min_size=1, max_size=8)
)
def test_marginals_match_brute_force(chain):
    scores, transitions = np.array(chain).T
    transitions[0] = 0
    taggings = np.array(list(itertools.product([0, 1], repeat=len(chain))))
    pairs = taggings * np.roll(taggings, 1, axis=1)
    weights = np.exp(taggings @ scores + pairs @ transitions)
    # Tile 30 independent copies so that the chain crosses several chunk boundaries.
    actual = forward_backward(np.tile(scores, 30), np.tile(transitions, 30))
    assert actual.tagged == pytest.approx(
        np.tile(weights @ taggings / weights.sum(), 30)
    )
    assert actual.both[-len(chain) :][1:] == pytest.approx(
        (weights @ pairs / weights.sum())[1:]
    )
    assert actual.log_partition == pytest.approx(30 * np.log(weights.sum()))


def test_evidence_propagates_along_long_chain():
    scores = np.array([0.0, *[-30.0] * 999, -15.0])
    assert forward_backward(scores, np.full(1_001, 30.0)).tagged.min() > 0.999


def test_tokens_have_code_point_offsets_and_are_case_insensitive():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    tokens = TokenizedTexts.of(texts)
    actual = [
        texts[t][a:b]
        for t, a, b in zip(tokens.text, tokens.start, tokens.end, strict=True)
    ]
    assert actual == [
        w for text in texts for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", text)
    ]
    first, second, third = TokenizedTexts.of(["École", "écolE, écoles"]).forms.T
    assert (first == second).all() and list(first == third) == [False] * 4 + [True] * 2


def make_labeled_spans() -> tuple[list[str], list[list[dict]]]:
    """Return texts and labeled spans, each covering an insult and the next three words."""
    parts = [
        (generate_text(n, 8), f"blarg {generate_text(-n, 3)}", generate_text(n + 99, 8))
        for n in range(60)
    ]
    spans = [
        [{"start": len(prefix), "end": len(prefix + phrase)}]
        for prefix, phrase, _ in parts
    ]
    return list(map(" ".join, parts)), spans


def fit_in_slices(texts: list[str], spans: list, size: int) -> ChainCrf:
    features = tagged_features(texts, spans)
    starts = range(0, len(texts), size)
    batches = [
        Examples.of(texts[i : i + size], spans[i : i + size], features) for i in starts
    ]
    return ChainCrf.fit(features, lambda batch_fn: sum(map(batch_fn, batches)), l2=0.5)


def test_learns_positive_transition_weight_regardless_of_batch_size():
    texts, spans = make_labeled_spans()
    model, batched_model = (fit_in_slices(texts, spans, size) for size in (60, 7))
    assert model.transition > 2
    assert model.marginals(texts)[1].sum() == pytest.approx(4 * 60, rel=0.01)
    assert batched_model.marginals(texts)[1] == pytest.approx(
        model.marginals(texts)[1], abs=1e-7
    )


def test_gradient_matches_finite_differences():
    texts, spans = (items[:3] for items in make_labeled_spans())
    features = tagged_features(texts, spans)
    examples = Examples.of(texts, spans, features)
    params = np.random.default_rng(0).normal(size=len(features) + 2)
    steps = 1e-5 * np.eye(len(params))
    deltas = [
        examples.surprise(params + h)[0] - examples.surprise(params - h)[0]
        for h in steps
    ]
    assert examples.surprise(params)[1:] == pytest.approx(
        np.array(deltas) / 2e-5, abs=1e-6
    )


def test_chunking_preserves_tokens_features_and_marginals(monkeypatch):
    texts, spans = make_labeled_spans()
    model = fit_in_slices(texts, spans, 60)
    texts = ["", " ".join(texts), " " * 99, "one", ""]
    unchunked, (_, expected) = TokenizedTexts.of(texts), model.marginals(texts)
    monkeypatch.setattr(words, "PIECE_LENGTH", 11)
    monkeypatch.setattr(crf, "PIECE_WORDS", 3)
    for name, values in vars(TokenizedTexts.of(texts)).items():
        assert np.array_equal(values, getattr(unchunked, name))
    assert model.marginals(texts)[1] == pytest.approx(expected, rel=1e-9)


def test_peak_memory_per_character_is_bounded_for_large_text():
    model = fit_in_slices(*make_labeled_spans(), 60)
    text = generate_text(0, 10_000) * 100
    tracemalloc.start()
    model.marginals([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 12 * len(text)


def test_scores_and_spans_match_brute_force(spark, tagger):
    text = "an blarg zwibble de go grömp"
    tokens = TokenizedTexts.of([text])
    model = tagger.crf
    feature_weights = dict(zip(model.features, model.weights, strict=True))
    scores = [
        model.bias + sum(feature_weights.get(f, 0) for f in word)
        for word in tokens.features.T
    ]
    taggings = np.array(list(itertools.product([0, 1], repeat=6)))
    n_pairs = (taggings[:, 1:] * taggings[:, :-1]).sum(axis=1)
    weights = np.exp(taggings @ scores + model.transition * n_pairs)
    marginals = weights @ taggings / weights.sum()
    log_odds = tagger.intercept + tagger.slope * np.log1p(marginals @ marginals)
    (tags,) = evaluate(spark, [text], tagger.tag("text"))
    assert tags.score == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert list(tokens.touching([[span.asDict() for span in tags.spans]])) == list(
        marginals >= 0.5
    )


def test_classifies_unseen_documents(spark, tagger):
    texts = [
        *map(insulting, range(1_000, 1_050)),
        *(generate_text(n, 400) for n in range(2_000, 2_050)),
    ]
    scores = evaluate(
        spark, [*texts, "rare harmless bystander"], tagger.tag("text")["score"]
    )
    assert min(scores[:50]) > 0.5 > max(scores[50:])


def test_spans_locate_insults_even_at_end_of_long_text(spark, tagger):
    texts = ["😀 an BLARG, zwibble! de grömp", f"{generate_text(5, 250_000)} blarg"]
    actual = [
        [text[span.start : span.end] for span in tags.spans]
        for text, tags in zip(
            texts, evaluate(spark, texts, tagger.tag("text")), strict=True
        )
    ]
    assert actual == [["BLARG, zwibble", "grömp"], ["blarg"]]


def test_keep_clean_preserves_edge_case_rows_and_input_columns(spark, tagger):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "de"), (None, "de")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "blarg de zwibble")]), "score spans"
    )
    clean_df = tagger.keep_clean(docs)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(rows))
    for score, evidence, spans in evaluate(spark, [None, "?"], tagger.tag("text")):
        assert 0 <= score < 0.05 and (evidence, spans) == (0, [])
    assert tagger.keep_clean(make_documents_df(spark, [])).collect() == []


def test_fit_to_spans_matches_local_fit_after_save_and_load(spark, tmp_path):
    rows = [(f"de blarg {generate_text(n, 40)}", [(4, 6)]) for n in range(80)] + [
        (None, None)
    ]
    labeled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    ToxicityTagger.fit_to_spans(labeled_df).save(Folder(spark, str(tmp_path)))
    loaded_tagger = ToxicityTagger.load(Folder(spark, str(tmp_path)))
    (tags,) = evaluate(spark, ["an de blarg go"], loaded_tagger.tag("text"))
    assert [tuple(span) for span in tags.spans] == [(6, 11)]
    local_model = fit_in_slices(
        [text for text, _ in rows[:80]], [[{"start": 4, "end": 6}]] * 80, 80
    )
    assert loaded_tagger.crf.weights == pytest.approx(local_model.weights, abs=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, 0)], [(1, 1)]])
def test_insufficient_training_data_warns_and_scores_zero(spark, rows):
    docs = make_documents_df(spark, [(doc_id, "blarg") for doc_id, _ in rows])
    with pytest.warns(UserWarning, match="every text will score 0"):
        untrained_tagger = ToxicityTagger.fit_to_labels(
            docs, make_labels_df(spark, rows)
        )
    assert evaluate(spark, ["blarg"], untrained_tagger.tag("text")["score"]) == [0]
