"""Test automaton token counts against naive greedy longest matching and a WordPiece library."""

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from broadsheet.llm import queries
from broadsheet.llm.token_counts import PieceAutomaton
from tests.support import rows


def greedy_token_count(word, vocabulary):
    start, count = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            i
            for i in range(start + 1, len(word) + 1)
            if prefix + word[start:i] in vocabulary
        ]
        if not ends:
            return 0
        start, count = ends[-1], count + 1
    return count


@given(
    st.sets(st.from_regex(r"(##)?[abc]{1,5}", fullmatch=True), min_size=5), st.randoms()
)
@settings(max_examples=60, deadline=None, database=None)
def test_automaton_matches_greedy_count_for_any_vocabulary(vocabulary, rng):
    automaton = PieceAutomaton.from_word_pieces(vocabulary)
    pieces = sorted(piece.removeprefix("##") for piece in vocabulary)
    for n_pieces in [1, 2, 3, 4] * 5:
        word = "".join(rng.choices(pieces, k=n_pieces))
        assert automaton.count(word) == greedy_token_count(word, vocabulary)


def test_failure_transition_can_emit_multiple_tokens():
    automaton = PieceAutomaton.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert [automaton.count(word) for word in ["abcdz", "abcdx", "abcd", "b"]] == [
        4,
        1,
        0,
        0,
    ]


def test_token_count_query_matches_reference_wordpiece(spark, mixed_corpus, texts):
    model = sentencepiece.SentencePieceProcessor(
        queries.tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE)
    )
    vocabulary = {"[UNK]": 0}
    for i in range(len(model)):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            piece = model.id_to_piece(i)
            vocabulary[piece if piece.startswith("▁") else f"##{piece}"] = i
    tokenizer = WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)

    def compute_counts(text):
        words = [
            tokenizer.tokenize(f"▁{word.decode()}")
            for word in (text or "").encode().split()
        ]
        return (
            len(words),
            sum(map(len, words)),
            sum(tokens[0].id == 0 for tokens in words),
        )

    expected = [(i, *compute_counts(text)) for i, text in enumerate(texts)]
    assert rows(queries.token_counts(spark, mixed_corpus)) == expected
    assert any(n_unknown for *_, n_unknown in expected)
