import numpy as np
import pytest

from changewake.llm import queries
from changewake.llm.language import TrainingConfig, fit_language_model
from tests.llm.corpora import frame, make_prose, with_conflicting_columns

# Syllables for three synthetic test languages.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ka lo zür sch ne", "cc": "да ло ми не су"}


def collect_predictions(model, docs) -> list[tuple]:
    return [tuple(row[0]) for row in docs.select(model.predict("text")).collect()]


def test_sharded_training_is_sparse_calibrated_and_handles_edge_cases(spark):
    rows = [
        (doc_id, make_prose(30, doc_id, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for doc_id in range(80)
    ]
    edge_cases = [
        (None, None, "dd"),
        (1, "123", "dd"),
        (2, "kalo", None),
        *rows[:1] * 30,
    ]
    docs = with_conflicting_columns(frame(spark, rows + edge_cases))
    model = fit_language_model(
        docs, TrainingConfig(examples_per_language=60, shard_examples=50, l1=0.1)
    )
    assert model.languages == ["aa", "bb", "cc"] and model.temperature != 1
    assert 0 < len(model.features) < (model.idf < model.idf.max()).sum()

    unseen = [
        make_prose(12, 999, syllables=syllables) for syllables in SYLLABLES.values()
    ]
    long_text = f"{unseen[0] * 20} {make_prose(100_000, 5, syllables=SYLLABLES['cc'])}"
    texts = [*unseen, unseen[1].upper(), long_text, None, "", "12 + 3 = 15"]
    predictions = collect_predictions(model, frame(spark, list(enumerate(texts))))
    assert [lang for lang, _ in predictions] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert (
        all(0.5 < score <= 1 for _, score in predictions[:5])
        and predictions[-1][1] == 0
    )
    assert predictions[1] == predictions[3]


@pytest.mark.parametrize(
    ("rows", "guess"), [([], ("und", 0)), ([(1, "kalo", "aa")], ("aa", 1))]
)
def test_trains_on_zero_or_one_language(spark, rows, guess):
    model = fit_language_model(frame(spark, rows), TrainingConfig(epochs=1))
    assert collect_predictions(model, frame(spark, [(1, "words")])) == [guess]
    assert collect_predictions(model, frame(spark, [])) == []


def test_held_out_accuracy_matches_mean_confidence(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).filter("held_out")
    rows = predictions_df.join(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id"
    ).collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy >= 0.97
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.05)
