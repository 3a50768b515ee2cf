"""Tests for language identification: held-out accuracy, model hierarchy and undetermined texts."""

import random

import pandas as pd
import pytest

from broadsheet.llm import languages, queries
from broadsheet.llm.languages import LanguageIdentifier
from tests.support import rows

# Synthetic languages: those in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk or en hv øj",
    "sv": "sk or en ck än",
    "nb": "sk or en kj øy",
    "es": "ci la do ñe ll",
    "pt": "ci la do ão nh",
    "zz": "ки ра то ми су",
}


def generate_language_text(lang, n_words, rng):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def test_predicts_language_of_held_out_documents(spark, large_corpus):
    result = queries.language_predictions(spark, large_corpus).toArrow().to_pandas()
    ground_truth = pd.read_parquet(
        f"{large_corpus}/documents.parquet", columns=["doc_id", "lang"]
    )
    held_out = result[result.held_out].merge(ground_truth)
    assert (held_out.lang_pred == held_out.lang).groupby(
        held_out.lang
    ).mean().min() > 0.99
    assert result.score.between(0, 1).all()


def test_fits_pairwise_classifiers_only_between_families_and_within_each_family(frame):
    rng = random.Random(0)
    labelled_texts = [
        (lang, generate_language_text(lang, 20, rng)) for lang in [*SYLLABLES] * 40
    ]
    schema = "lang string, text string"
    identifier = LanguageIdentifier.fit(
        frame(labelled_texts[:180], schema), per_language=20
    )
    assert identifier.languages == [["da", "nb", "sv"], ["es", "pt"], ["zz"]]
    assert len(identifier.family_vote.weights) == 3
    assert [len(classifier.weights) for classifier in identifier.language_votes] == [
        3,
        1,
        0,
    ]
    predictions = identifier.identify(frame(labelled_texts[180:], schema)).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.5 for row in predictions)


def test_texts_without_letters_are_undetermined(frame, documents):
    labelled_texts = [("en", "a text"), ("de", "123"), (None, "b"), ("fr", None)]
    train_df = frame(labelled_texts, "lang string, text string")
    docs = documents([None, "", "12 ?! 🙂 ½", "語"])
    predictions_df = LanguageIdentifier.fit(train_df).identify(docs).drop("text")
    assert rows(predictions_df) == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "en", 1),
    ]


@pytest.mark.parametrize("filler", ["cilado", "{}"], ids=["copies", "no letters"])
def test_duplicates_and_texts_without_letters_do_not_reduce_sample_size(frame, filler):
    rng = random.Random(0)
    labelled_texts = [
        (lang, generate_language_text(lang, 20, rng))
        for lang in ["es", "da"] * 100 + ["pt"] * 5
    ]
    labelled_texts += [("es", filler.format(i)) for i in range(3000)] + labelled_texts[
        -1:
    ] * 1000
    sample_df = languages._sample_per_language(
        frame(labelled_texts, "lang string, text string"), "lang", "text", 20, 0
    )
    assert rows(sample_df.groupBy("lang").count()) == [
        ("da", 20),
        ("es", 20),
        ("pt", 5),
    ]


def test_rejects_too_many_languages(spark):
    docs = spark.range(languages.MAX_LANGUAGES + 1).selectExpr(
        "id AS lang", "'text' AS text"
    )
    with pytest.raises(ValueError, match="languages"):
        LanguageIdentifier.fit(docs)
