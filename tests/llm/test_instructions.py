"""Tests for conversation packing against a reference that tokenizes and concatenates each turn."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from broadsheet.llm import queries
from broadsheet.llm.instructions import pack_conversations
from broadsheet.llm.packing import SequenceLimits, assemble_sequences
from tests.llm.test_packing import assert_contiguous_spans
from tests.llm.texts import generate_text
from tests.support import nulls_first

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, start string"
# These chat turns are synthetic test data.
EDGE_CASE_TURNS = [
    (None, 0, "user", "whose turn is this"),
    (-1, None, None, None),
    (-1, 0, "user", ""),
    *[(-1, 1, "assistant", "said twice")] * 2,
    (-1, 1, "assistant", "a rival answer"),
    (-2, 0, "assistant", generate_text(2000)),
    *((-3, i, ["user", "assistant"][i % 2], generate_text(3)) for i in range(500)),
]


def token_ids_with_loss_mask(turns, tokenizer):
    """Return each conversation's token ids in order, paired with their loss mask values."""

    def sort_key(turn):
        _, turn_number, _, text = turn
        return nulls_first([turn_number, sha256((text or "").encode()).hexdigest()])

    tokens_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(set(turns), key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        tokens_by_conv[conv_id] += [(token, role == "assistant") for token in ids]
    return tokens_by_conv


def test_preserves_all_tokens_and_splits_only_oversized_conversations(
    frame, corpus, many_partitions
):
    path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    limits = SequenceLimits(1024, 3, 600)
    corpus_turns = pq.read_table(f"{corpus}/conversations.parquet").to_pylist()
    turns = EDGE_CASE_TURNS + [tuple(row.values()) for row in corpus_turns]
    packed_df = pack_conversations(
        frame([(*row, "x") for row in turns], TURNS_SCHEMA), path, 2, limits
    )

    actual = defaultdict(list)
    n_examples = defaultdict(int)
    sequences = defaultdict(list)
    for example in sorted(packed_df.collect(), key=lambda example: example.start):
        ids = np.frombuffer(example.ids, "<u4").tolist()
        assert (example.length, example.loss_tokens) == (
            len(ids),
            sum(example.loss_mask),
        )
        assert example.start == len(actual[example.conv_id])
        actual[example.conv_id] += zip(ids, example.loss_mask, strict=True)
        n_examples[example.conv_id] += 1
        sequences[example.sequence_id].append(example)

    assert actual == token_ids_with_loss_mask(turns, Tokenizer.from_file(path))
    for conv_id, tokens in actual.items():
        n_loss_tokens = sum(is_loss_token for _, is_loss_token in tokens)
        within_limits = (
            len(tokens) <= limits.tokens and n_loss_tokens <= limits.loss_tokens
        )
        assert (n_examples[conv_id] == 1) == within_limits
    for examples in sequences.values():
        assert (
            assert_contiguous_spans(
                (example.offset, example.length) for example in examples
            )
            <= limits.tokens
        )
        assert len(examples) <= limits.segments
        assert sum(example.loss_tokens for example in examples) <= limits.loss_tokens


def test_loss_mask_includes_assistant_turns_and_excludes_padding(frame):
    path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    turns = [
        (1, 0, "user", "a b", ""),
        (1, 1, "assistant", "c", ""),
        (2, 0, "assistant", "", ""),
    ]
    packed_df = pack_conversations(
        frame(turns, TURNS_SCHEMA), path, end_id=2, limits=SequenceLimits(8, 8, 8)
    )
    [sequence] = assemble_sequences(
        packed_df, length=8, pad_id=0, masks=["loss_mask"]
    ).collect()
    assert sequence.segment_lengths == [5, 1]
    assert sequence.loss_mask == [False] * 3 + [True] * 3 + [False] * 2


def test_empty_input_produces_no_examples(frame):
    path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    assert pack_conversations(frame([], TURNS_SCHEMA), path, end_id=2).isEmpty()
