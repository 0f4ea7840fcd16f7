import pytest

from quayside.frames import create_local_df
from quayside.llm.language import MAX_LANGUAGES, LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def fit_language_model(spark, rows):
    training_df = create_local_df(spark, rows, "text string, lang string")
    return LanguageModel.fit(with_conflicting_columns(training_df).repartition(3))


def identify_languages(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted_by_id(
            documents(spark, texts).select("doc_id", model.identify("text"))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for seed in range(40)
        for lang in SYLLABLES
    ]
    return fit_language_model(
        spark,
        [
            *rows,
            rows[0],
            (None, "north"),
            ("42", "digits"),
            (generate_text(0, 99), None),
        ],
    )


def test_identifies_unseen_monolingual_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [
        generate_text(100 + seed, 3 + seed, lang).upper()
        for seed, lang in enumerate(expected)
    ]
    predictions = identify_languages(spark, model, texts)
    assert model.languages == ("east", "north", "south")
    assert [(prediction.lang, prediction.mixture) for prediction in predictions] == [
        (lang, {lang: 1}) for lang in expected
    ]
    assert min(prediction.score for prediction in predictions) > 0.9


@pytest.mark.parametrize(
    "words",
    [
        {"north": 700, "south": 300},
        {"north": 100, "south": 150, "east": 250},
        {"south": 30_000, "north": 270_000},
    ],
)
def test_estimates_language_proportions_in_mixed_text(spark, model, words):
    text = " ".join(generate_text(500, count, lang) for lang, count in words.items())
    (prediction,) = identify_languages(spark, model, [text])
    proportions = {lang: count / sum(words.values()) for lang, count in words.items()}
    assert prediction.mixture == pytest.approx(proportions, abs=0.02)
    assert prediction.lang == max(words, key=words.get)
    assert prediction.score == pytest.approx(max(proportions.values()), abs=0.02)


def test_short_foreign_phrase_does_not_add_second_language(spark, model):
    (prediction,) = identify_languages(
        spark, model, [f"{generate_text(1, 400)} {generate_text(2, 6, 'south')}"]
    )
    assert prediction.mixture == {"north": 1}


def test_handles_texts_without_letters_or_in_unknown_script(spark, model):
    *predictions, unknown_script = identify_languages(
        spark, model, [*EDGE_CASE_TEXTS, "́ ²", "αβγ δεζη θικλμ " * 20]
    )
    undetermined_indices = [
        i for i, prediction in enumerate(predictions) if prediction.lang == "und"
    ]
    assert undetermined_indices == [0, 1, 2, 5, len(EDGE_CASE_TEXTS)] and predictions[
        0
    ] == ("und", 0, {})
    assert all(0 <= prediction.score <= 1 for prediction in predictions)
    assert unknown_script.lang in SYLLABLES and unknown_script.score == 0


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        spark, [(generate_text(1, 500), lang) for lang in "ba"]
    )
    (prediction,) = identify_languages(spark, tied_model, [generate_text(2, 50)])
    assert prediction.lang == "a" and prediction.score == pytest.approx(0.5)


def test_handles_empty_inputs_and_rejects_too_many_languages(spark, model):
    assert identify_languages(spark, fit_language_model(spark, []), ["some text"]) == [
        ("und", 0, {})
    ]
    assert identify_languages(spark, model, []) == []
    assert identify_languages(spark, model, [None]) == [("und", 0, {})]
    with pytest.raises(ValueError, match="at most"):
        fit_language_model(spark, [("text", str(i)) for i in range(MAX_LANGUAGES + 1)])
