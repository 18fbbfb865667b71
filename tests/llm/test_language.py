"""Tests for language identification, using synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cartflow.llm.language import LanguageModel, fit_language_model, fit_mixtures
from cartflow.llm.queries import language_guesses
from tests.compare import assert_rows, to_records
from tests.llm.texts import documents, make_edge_case_documents, random_sentence

ALPHABETS = {"aa": "aeiklmnot", "bb": "aeubdfgrs", "cc": "аеиклмнот"}


def make_language_text(lang: str, num_words: int, seed: int = -1) -> str:
    return random_sentence((lang, seed), num_words, ALPHABETS[lang])


def make_language_documents(spark, rows):
    return documents(spark, rows).withColumnRenamed("source", "lang")


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (i, make_language_text(lang, 400, i), lang)
        for i in range(30)
        for lang in ALPHABETS
    ]
    return fit_language_model(
        make_language_documents(
            spark, [*rows, (99, make_language_text("aa", 9000), None), (98, None, "dd")]
        )
    )


def mixture(model: LanguageModel, text: str) -> dict[str, float]:
    (prediction,) = model.verdicts(pa.array([text])).to_pylist()
    assert {"lang": prediction["lang"], "share": prediction["score"]} == prediction[
        "mixture"
    ][0]
    return {
        component["lang"]: component["share"] for component in prediction["mixture"]
    }


def test_detects_languages_and_proportions(model):
    assert model.languages == tuple(ALPHABETS)
    assert mixture(model, make_language_text("bb", 300)) == {"bb": 1.0}
    bilingual = mixture(
        model, f"{make_language_text('aa', 90)} {make_language_text('bb', 210)}"
    )
    assert bilingual == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.02)
    trilingual = mixture(
        model,
        f"{make_language_text('aa', 50)} {make_language_text('bb', 30)} {make_language_text('cc', 20)}",
    )
    assert trilingual == pytest.approx({"aa": 0.5, "bb": 0.3, "cc": 0.2}, abs=0.02)


def test_mixture_can_include_all_trained_languages(spark):
    alphabets = dict(zip("vwxyz", ["abcde", "fghij", "klmno", "pqrst", "uvwxy"]))
    rows = [
        (0, random_sentence(lang, 3000, letters), lang)
        for lang, letters in alphabets.items()
    ]
    text = " ".join(
        random_sentence("mixed", 40, letters) for letters in alphabets.values()
    )
    shares = mixture(fit_language_model(make_language_documents(spark, rows)), text)
    assert shares == pytest.approx(dict.fromkeys(alphabets, 0.2), abs=0.02)


def test_single_foreign_word_does_not_add_a_language(model):
    assert mixture(
        model, f"{make_language_text('aa', 60)} {make_language_text('cc', 1)}"
    ) == {"aa": 1.0}


def test_long_text_is_not_truncated(model):
    shares = mixture(
        model, f"{make_language_text('aa', 20_000)} {make_language_text('cc', 30_000)}"
    )
    assert shares == pytest.approx({"cc": 0.6, "aa": 0.4}, abs=0.01)


def test_fitted_shares_match_maximum_likelihood_estimate():
    likelihoods = np.array([[1, 1, 1, 0.1, 0.3], [0.1, 0.2, 0.05, 1, 1]], np.float32)
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    shares, log_likelihoods = fit_mixtures(
        likelihoods, np.array([5]), np.ones((2, 1), bool)
    )
    assert shares[0, 0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.002)
    assert log_likelihoods[0] == pytest.approx(grid_log_likelihoods.max(), abs=1e-4)


def test_texts_without_letters_are_undetermined(model):
    predictions = model.verdicts(
        pa.array([None, "", "12 + 3 🙂 —", "ª", "木"])
    ).to_pylist()
    assert predictions[:3] == [{"lang": "und", "score": 0.0, "mixture": []}] * 3
    assert all(prediction["lang"] in ALPHABETS for prediction in predictions[3:])
    assert model.verdicts(pa.array([None], pa.string())).to_pylist() == predictions[:1]


def test_fits_on_edge_case_rows_and_predicts_each_independently(spark):
    rows = make_edge_case_documents()
    docs = make_language_documents(spark, rows)
    fitted_model = fit_language_model(docs)
    single_row_predictions = [
        fitted_model.verdicts(pa.array([text], pa.string()))[0].as_py()
        for _, text, _ in rows
    ]
    predictions = docs.select("doc_id", fitted_model.identify(col("text"))["lang"])
    assert_rows(
        predictions,
        [
            (row[0], prediction["lang"])
            for row, prediction in zip(rows, single_row_predictions)
        ],
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(docs, max_languages=2)


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_language_documents(spark, [])
    fitted_model = fit_language_model(empty_df)
    assert fitted_model.verdicts(pa.array(["word"]))[0]["lang"].as_py() == "und"
    assert empty_df.select(fitted_model.identify(col("text"))).collect() == []


def test_predicts_language_of_held_out_documents(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = to_records(language_guesses(spark, large_sample_dir).join(labels, "doc_id"))
    assert len(rows) == labels.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.99
    )
