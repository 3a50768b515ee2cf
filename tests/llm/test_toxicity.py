"""Test the abuse grammar, learning insults from labelled data, and held-out accuracy.

The abusive sentences in this module are synthetic test data.
"""

import random

import pandas as pd
import pyarrow as pa
import pytest

from broadsheet.llm import queries, toxicity
from broadsheet.llm.abuse_grammar import Lexicon, find_abusive_clauses
from broadsheet.llm.toxicity import ToxicityScorer, learn_insults
from broadsheet.llm.transducers import ArcTable, Transducer, compose
from tests.llm.texts import generate_text
from tests.support import rows


@pytest.mark.parametrize(
    "text, weights",
    [
        ("Take out the trash.", [1]),
        ("What a stupid, pathetic clown", [3]),
        ("You are an IDIOT!", [3]),
        ("You are not an idiot.", [0.15]),
        ("I don’t think you are an idiot", [0.15]),
        ("No, you are an idiot", [3]),
        ("Not clever but stupid", [1]),
        ("She said you are an idiot.", [0.15]),
        ("I said you are an idiot.", [3]),
        ('He wrote: "You fool. I will hurt you." You fool', [0.15, 0.3, 3]),
        ('An open "quote\nYou fool', [3]),
        ("I will kill you", [6]),
        ("I will never kill you", [0.3]),
        ("You should die", [6]),
        ("You should kill the process. Batteries die.", []),
        ("Thank you. Trash goes out on Monday", [1]),
        ("Foolproof clownfish", []),
        ("", []),
    ],
)
def test_grammar_assigns_expected_clause_weights(text, weights):
    [clauses] = find_abusive_clauses(pa.array([text]), Lexicon())
    assert [weight for _, _, weight in clauses] == pytest.approx(weights)


def test_composition_chains_outputs_and_multiplies_weights():
    alternate_case = Transducer(
        0, lambda n, symbol: (1 - n, symbol.upper() if n else symbol, 2.0)
    )
    stop_on_b = Transducer(
        None, lambda _, symbol: (None, "stop" if symbol == "B" else symbol, 1.5)
    )
    segments = ArcTable(compose(alternate_case, stop_on_b)).segments(
        "abbaab", frozenset({"stop"})
    )
    assert list(segments) == [(0, 1, "stop", 9.0), (2, 5, "stop", 81.0)]


def test_default_scorer_flags_only_targeted_abuse_even_at_end_of_long_text(documents):
    texts = [
        None,
        "Take out the trash.",
        "You are not a fool",
        f"Été {generate_text(50_000)}. You fool!",
    ]
    scored = sorted(ToxicityScorer().score(documents(texts)).collect())
    assert [row.score >= queries.TOXIC_FROM for row in scored] == [
        False,
        False,
        False,
        True,
    ]
    [clause] = scored[-1].clauses
    assert texts[-1][clause.start : clause.end] == "You fool"


def test_learns_insult_stem_without_overfitting_to_duplicated_text(frame):
    rng = random.Random(0)
    make_insult = "zorg{}".format
    toxic = [
        f"{generate_text(30, rng)} {make_insult(a)} {make_insult(b)}"
        for a, b in zip("klmnop", "qrstuv")
    ]
    data = [(1, text) for text in toxic + toxic[:1] * 50] + [
        (0, generate_text(30)) for _ in range(50)
    ]
    sample = frame(
        [(i, *row) for i, row in enumerate(data)], "id long, label int, text string"
    )
    assert learn_insults(sample) == ["zorg+"]
    symbols = map(Lexicon(insults=["zorg+"]).symbol, ["zorgen", "zorg", "you"])
    assert list(symbols) == ["insult", "word", "target"]


def test_duplicates_of_long_toxic_text_do_not_prevent_learning_other_insults(
    frame, documents
):
    rng = random.Random(0)
    stems = ["zorg", "plux", "wump"]
    long_text = f"{generate_text(2000, rng)} snorka snorko"
    duplicates = [long_text] * 20 + [
        long_text.replace(word, generate_text(1, rng))
        for word in long_text.split()[:20]
    ]
    toxic = [
        f"{generate_text(30, rng)} {stem}{a} {stem}{a}s"
        for stem in stems
        for a in "klmnop"
    ]
    clean = [generate_text(30, rng) for _ in range(62)]
    label_values = [1] * len(duplicates + toxic) + [0] * len(clean)
    labels = frame(enumerate(label_values), "doc_id long, toxic int")
    scorer = ToxicityScorer.fit(documents(duplicates + toxic + clean), labels)
    assert set(stems) <= set(scorer.lexicon.stems)
    unseen = [f"{generate_text(30, rng)} {stem}y {stem}z" for stem in stems] + [
        generate_text(30, rng)
    ]
    scored = sorted(scorer.score(documents(unseen)).collect())
    assert [row.score >= queries.TOXIC_FROM for row in scored] == [
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_learned_insults_are_independent_of_shortlist_size(frame, monkeypatch, size):
    rng = random.Random(0)
    insults = ["zorg", "zorgen", "zorgens", "zorgul", "pluxa", "pluxö", "wump", "snork"]
    data = [(1, " ".join(rng.sample(insults, 1 + i % 3))) for i in range(40)]
    data += [(0, word) for word in ["zorgul"] * 9 + ["wump", "pluxen"]]
    sample = frame(
        [(i, *row) for i, row in enumerate(data)], "id long, label int, text string"
    )
    expected = learn_insults(sample)
    assert len(expected) > size
    monkeypatch.setattr(toxicity, "SHORTLIST", size)
    assert learn_insults(sample) == expected


def test_texts_are_deduplicated_before_sampling(frame, documents):
    def fit(data):
        labels = frame(enumerate(label for label, _ in data), "doc_id long, toxic int")
        scorer = ToxicityScorer.fit(
            documents(text for _, text in data), labels, max_rows=20
        )
        return scorer.lexicon.stems, scorer.lexicon.symbols, scorer.coefficients

    rng = random.Random(0)
    data = [(1, f"zorg{a} zorg{a}s") for a in "klmnop"] + [
        (1, f"{generate_text(9, rng)} you fool")
    ]
    data += [(0, generate_text(9, rng)) for _ in range(13)]
    assert fit(data + data[6:8] * 200) == fit(data)


def test_builtin_insult_common_in_clean_documents_is_removed_from_lexicon(
    frame, documents
):
    texts = [f"la vile {generate_text(9)}" for _ in range(30)] + [
        "loser scum",
        "scum vile loser",
    ] * 3
    labels = frame([(i, int(i >= 30)) for i in range(36)], "doc_id long, toxic int")
    lexicon = ToxicityScorer.fit(documents(texts), labels).lexicon
    symbols = map(lexicon.symbol, ["vile", "loser", "loses", "idiot"])
    assert list(symbols) == ["word", "insult", "word", "insult"]


def test_scorer_is_accurate_on_held_out_documents(spark, large_corpus):
    result = queries.toxicity_scores(spark, large_corpus).toArrow().to_pandas()
    assert (result.predicted == (result.score >= 0.3)).all()
    held_out = result[result.held_out].merge(
        pd.read_parquet(f"{large_corpus}/labels.parquet")
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.01
    assert positive_rate[1] > 0.93


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    flip_held_out = "if(crc32(string(doc_id)) % 4 = 2, 1 - {0}, {0}) AS {0}".format
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    labels.selectExpr(
        "doc_id", flip_held_out("quality"), flip_held_out("toxic")
    ).write.parquet(str(tmp_path / "labels.parquet"))
    for query in (queries.toxicity_scores, queries.quality_scores):
        assert rows(query(spark, str(tmp_path))) == rows(query(spark, corpus))
