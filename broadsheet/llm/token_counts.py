"""Count greedy WordPiece tokens in linear time without materializing them.

Longest-match-first tokenization normally backtracks when a long match fails. Here each trie node
stores how many tokens a failure emits and the node where matching resumes, so each character is
read once. This is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with counts in
place of its lists of failure pops.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from broadsheet.llm.arrays import to_struct_array
from broadsheet.llm.batches import sanitize_text, with_computed_fields
from broadsheet.llm.words import Words

WORD_START, INSIDE_WORD, STUCK = 0, 1, -1


class PieceAutomaton:
    """Two tries with failure links, one for word-initial pieces and one for continuation pieces.

    An empty initial piece represents a standalone word-start marker, which counts as a token.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(INSIDE_WORD, piece) for piece in continuation_pieces if piece
        }
        self.failure = [
            INSIDE_WORD if node in terminal_nodes else STUCK
            for node in range(len(self.edges))
        ]
        self.popped = [int(node in terminal_nodes) for node in range(len(self.edges))]
        self._link(terminal_nodes)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceAutomaton":
        """Build from a WordPiece vocabulary, where ``prefix`` marks continuation pieces."""
        pieces = [piece for piece in pieces if piece]
        return cls(
            [piece for piece in pieces if not piece.startswith(prefix)],
            [
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ],
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceAutomaton":
        """Build from a SentencePiece model's regular pieces, where U+2581 marks a word start."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [
            processor.id_to_piece(i)
            for i in range(len(processor))
            if not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
        ]
        return cls(
            [piece[1:] for piece in pieces if piece.startswith("▁")],
            [piece for piece in pieces if not piece.startswith("▁")],
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Set non-terminal failure links breadth-first, as each depends only on shallower nodes."""
        queue = deque([WORD_START, INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    continue
                fallback = self.failure[parent]
                n_popped = self.popped[parent]
                while fallback != STUCK and character not in self.edges[fallback]:
                    fallback, n_popped = (
                        self.failure[fallback],
                        n_popped + self.popped[fallback],
                    )
                if fallback != STUCK:
                    self.failure[node], self.popped[node] = (
                        self.edges[fallback][character],
                        n_popped,
                    )

    def count(self, word: str) -> int:
        """Return the greedy token count for a non-empty word, or 0 if any part has no match."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, n_tokens = WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                n_tokens += popped[node]
                node = failure[node]
                if node == STUCK:
                    return 0
            node = next_node
        while node not in (INSIDE_WORD, STUCK):
            n_tokens += popped[node]
            node = failure[node]
        return n_tokens if node == INSIDE_WORD else 0


def count_tokens(
    docs: DataFrame, automaton: PieceAutomaton, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for the full text, without a shuffle.

    Words are split on ASCII whitespace and may be any length. As in WordPiece, a word that cannot
    be fully matched greedily is one unknown token. All counts are 0 for null and blank texts.
    """

    def count_batch(texts: pa.Array) -> pa.StructArray:
        words = Words.split(texts)
        piece_counts = np.fromiter(
            map(automaton.count, words.distinct_strings()), np.int32
        )
        return to_struct_array(
            n_words=words.counts,
            n_tokens=words.total(np.maximum(piece_counts, 1)),
            n_unknown=words.total(piece_counts == 0),
        )

    return with_computed_fields(
        docs,
        sanitize_text(text_col),
        count_batch,
        "n_words long, n_tokens long, n_unknown long",
    )
