"""CRF marginals match brute-force enumeration, and the model detects unseen toxic texts and spans."""

import inspect
import math
import random
import re
import shutil
from itertools import compress, islice, pairwise, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from pingrid.llm import crf, queries, toxicity
from pingrid.llm.crf import fit_span_tagger, forward_backward, extract_spans
from pingrid.llm.tokens import Tokens
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    assert_same_objective,
    make_df,
    generate_toxic_text,
    generate_prose,
)

LABELLED_SCHEMA = pa.schema({"text": pa.string(), "label": pa.int32()})
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# A made-up word that appears only in one heavily duplicated toxic text.
NEUTRAL_WORD = "quillon"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    duplicated_text = f"{generate_toxic_text(rng)} {NEUTRAL_WORD}"
    rows = [(generate_prose(rng), 0) for _ in range(300)] + [
        (generate_toxic_text(rng), 1) for _ in range(40)
    ]
    rows += [(f"{duplicated_text} {n}", 1) for n in range(150)] + [
        (None, 1),
        ("", 1),
        ("unlabelled", None),
    ]
    return toxicity.fit_toxicity_model(
        toxicity.infer_spans(make_df(spark, LABELLED_SCHEMA, rows))
    )


@pytest.mark.parametrize("transition", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force(transition):
    chains = [
        np.random.default_rng(size).normal(0, 3, size) for size in (1, 7, 2, 10, 1)
    ]
    expected, log_partition = [], 0.0
    for emissions in chains:
        tag_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
        transition_counts = [
            sum(a * b for a, b in pairwise(tags)) for tags in tag_sequences
        ]
        weights = np.exp(
            tag_sequences @ emissions + transition * np.array(transition_counts)
        )
        expected += list(weights @ tag_sequences / weights.sum())
        log_partition += np.log(weights.sum())
    is_first = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    marginals, odds = forward_backward(np.concatenate(chains), transition, is_first)
    assert marginals == pytest.approx(expected)
    assert np.log1p(odds).sum() == pytest.approx(log_partition)


def enumerate_tag_sequences(weights, bias, transition, text):
    """Map every possible tag sequence for a text to its unnormalised probability."""
    features = crf._feature_indices(Tokens(pa.array([text])))
    emissions = [
        bias + sum(weights[index] for index in indices) for indices in zip(*features)
    ]
    return {
        tags: math.exp(
            sum(compress(emissions, tags))
            + transition * sum(a * b for a, b in pairwise(tags))
        )
        for tags in product([0, 1], repeat=len(emissions))
    }


def test_loss_and_gradient_match_brute_force(spark):
    tags_by_text = {
        "ba wet sock ke": (0, 1, 1, 0),
        "wet li sock": (0, 0, 0),
        "mo": (0,),
    }
    rows = [
        (text, [{"start": 3, "end": 11}] * any(tags))
        for text, tags in tags_by_text.items()
    ]
    with patch.object(
        crf, "minimise", side_effect=lambda _, start, **__: start
    ) as mock_minimise:
        fit_span_tagger(
            make_df(spark, pa.schema({"text": pa.string(), "spans": SPANS_TYPE}), rows)
        )
    objective = inspect.getclosurevars(mock_minimise.call_args.args[0]).nonlocals[
        "objective"
    ]
    feature_indices = np.unique(
        crf._feature_indices(Tokens(pa.array(list(tags_by_text))))
    )

    def reference_loss(params):
        weights = dict(zip(feature_indices, params[2:], strict=True))
        chains = (
            (enumerate_tag_sequences(weights, *params[:2], text), tags)
            for text, tags in tags_by_text.items()
        )
        neg_log_likelihood = sum(
            math.log(sum(potentials.values()) / potentials[tags])
            for potentials, tags in chains
        )
        return neg_log_likelihood + 0.1 / 2 * sum(value**2 for value in params[1:])

    params = np.random.default_rng(0).normal(0, 0.5, 2 + len(feature_indices))
    assert_same_objective(objective, reference_loss, params, range(len(params)))


def test_document_score_matches_brute_force_marginals(model):
    text = f"ba {TOXIC_WORDS[0]} {TOXIC_WORDS[1]} ke li"
    tagger = model.tagger
    potentials = enumerate_tag_sequences(
        tagger.weights.astype(float), tagger.bias, tagger.transition, text
    )
    marginals = sum(np.array(tags) * p for tags, p in potentials.items()) / sum(
        potentials.values()
    )
    features = (
        1,
        math.log(sum(p for p in marginals if p >= 0.05) + 0.1),
        math.log(105 / 400),
    )
    score = model.judge(pa.array([text]))[0]["toxicity"].as_py()
    assert math.log(score / (1 - score)) == pytest.approx(
        np.dot(features, model.calibration)
    )


def test_large_vocabulary_retains_all_cues_and_tagged_words(spark):
    # Made-up five-letter words, which stemming leaves unchanged.
    words = [
        "".join(letters)
        for letters in islice(product("abcdefghijkl", repeat=5), 60_000)
    ]
    toxic_rows = [(" ".join(words[n::60]), 1) for n in range(60)]
    labelled_df = make_df(spark, LABELLED_SCHEMA, [*toxic_rows, ("z " * 400_000, 0)])
    examples_df = toxicity.infer_spans(labelled_df, toxicity.CueRules(min_evidence=1))
    assert all(
        spans == [(0, len(text))] * label
        for text, label, spans in examples_df.collect()
    )

    untagged_df = make_df(spark, LABELLED_SCHEMA, [(word, 0) for word in words[::600]])
    combined_df = examples_df.filter("label = 1").unionByName(
        untagged_df, allowMissingColumns=True
    )
    passages = crf._sample_training_passages(combined_df, max_passages=10).to_pylist()
    assert [row["weight"] for row in passages if not any(row["tags"])] == [10.0] * 10


def test_score_equal_to_threshold_is_toxic(spark, model):
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, [(1, "ba ke li")])
    score = toxicity.score_toxicity(documents_df, model).first().toxicity
    thresholds = score, math.nextafter(score, 1)
    assert [
        toxicity.drop_toxic(documents_df, model, threshold).count()
        for threshold in thresholds
    ] == [0, 1]


def test_tagger_learns_words_that_are_toxic_only_as_a_phrase(spark):
    rng = random.Random(1)
    rows = [("no spans given", None), (None, [])]
    for _ in range(60):
        start = len(prefix := generate_prose(rng, 20) + " ")
        rows.append(
            (
                f"{prefix}wet sock {generate_prose(rng, 9)}",
                [{"start": start, "end": start + 8}],
            )
        )
        rows.append(
            (f"{prefix}wet {generate_prose(rng, 9)} sock {generate_prose(rng, 9)}", [])
        )
    tagger = fit_span_tagger(
        make_df(spark, pa.schema({"text": pa.string(), "spans": SPANS_TYPE}), rows)
    )
    tokens = Tokens(pa.array(["😀 li, WET sock mo", "ba wet ke sock li", None]))
    spans = extract_spans(tokens, tagger.marginals(tokens) >= 0.5).to_pylist()
    assert spans == [[{"start": 6, "end": 14}], [], []] and tagger.transition > 0


def test_classifies_held_out_texts_and_locates_toxic_spans(spark, model):
    rng = random.Random(2)
    rows = [(generate_prose(rng), 0) for _ in range(100)] + [
        (generate_toxic_text(rng), 1) for _ in range(50)
    ]
    scored_rows = toxicity.score_toxicity(
        make_df(spark, LABELLED_SCHEMA, rows), model
    ).collect()
    for text, label, score, spans in scored_rows:
        assert (score >= toxicity.TOXICITY_THRESHOLD) == label
        flagged_words = " ".join(text[span.start : span.end] for span in spans).split()
        assert flagged_words == re.findall("|".join(TOXIC_WORDS), text)


def test_neutral_word_in_duplicated_toxic_text_is_not_learned_as_toxic(model):
    assert (
        model.judge(pa.array([f"ba {NEUTRAL_WORD} ke {NEUTRAL_WORD}"]))[0][
            "toxicity"
        ].as_py()
        < 0.1
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark, model):
    rng = random.Random(3)
    long_text = generate_prose(rng, 50_000)
    toxic_text = generate_toxic_text(rng)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, generate_prose(rng)),
        (4, long_text),
        (4, long_text),
    ]
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*clean_rows, (5, toxic_text), (6, f"{long_text} {toxic_text * 5}")],
    )
    documents_df = documents_df.selectExpr("*", "'own' AS toxicity", "false AS clean")
    scored_df = toxicity.score_toxicity(documents_df, model)
    assert scored_df.columns == [*documents_df.columns, "toxic_spans"]
    assert_same_rows(
        scored_df.filter("doc_id < 3")["toxicity", "toxic_spans"], [(0.0, [])] * 2
    )
    assert_same_rows(
        toxicity.drop_toxic(documents_df, model),
        [(*row, "own", False) for row in clean_rows],
    )
    assert (
        toxicity.score_toxicity(make_df(spark, DOCUMENTS_SCHEMA, []), model).collect()
        == []
    )


@pytest.mark.parametrize("rows", [[], [("all is well", 0)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, rows):
    model = toxicity.fit_toxicity_model(
        toxicity.infer_spans(make_df(spark, LABELLED_SCHEMA, rows))
    )
    assert model.judge(pa.array([" ".join(TOXIC_WORDS)]))[0]["toxicity"].as_py() < 0.1


def test_toxicity_scores_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    rows = collect_rows(labelled_df["held_out", "toxic", "predicted"])
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    assert (
        np.mean(
            [
                predicted
                for held_out, label, predicted in rows
                if held_out and label == 1
            ]
        )
        >= 0.8
    )
    assert (
        np.mean(
            [
                predicted
                for held_out, label, predicted in rows
                if held_out and label == 0
            ]
        )
        <= 0.02
    )

    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    flipped_label = expr(f"IF({queries.IS_HELD_OUT}, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert_same_rows(rescored_df["doc_id", "score"], scores_df["doc_id", "score"])
