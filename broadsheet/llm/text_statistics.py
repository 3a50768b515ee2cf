"""Document-level statistics used by quality rules and classifiers to detect low-quality text."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from broadsheet.llm.arrays import (
    to_struct_array,
    flatten_strings,
    flatten_lists,
    segment_ids,
    segment_sums,
)
from broadsheet.llm.batches import sanitize_text, with_computed_fields
from broadsheet.llm.words import Words

REPEAT_WINDOW = 5
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_stops": b".?",
    "n_exclamations": b"!",
    "n_commas": b",;:",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_upper_words",
    "n_short_words",
    "n_letterless_words",
)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    non_blank_lines = Words.of(pc.if_else(pc.ascii_is_space(lines), "", lines), offsets)
    is_duplicate = pd.Index(
        segment_ids(non_blank_lines.bounds) << 32 | non_blank_lines.codes
    ).duplicated()
    return non_blank_lines.counts, segment_sums(is_duplicate, non_blank_lines.bounds)


def _count_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's distinct words and the words covered by a repeated n-gram.

    An n-gram can only repeat if its prefix does, so n-grams are extended one word at a time and
    those that occur only once are pruned. They are compared by exact ids rather than hashes.
    """
    text_ids = segment_ids(words.bounds)
    starts = np.arange(len(text_ids))
    ngram_ids = text_ids
    n_distinct = None
    for offset in range(REPEAT_WINDOW):
        in_bounds = starts + offset < words.bounds[text_ids[starts] + 1]
        starts = starts[in_bounds]
        ngram_ids, keys = pd.factorize(
            ngram_ids[in_bounds] * len(words.distinct) + words.codes[starts + offset]
        )
        if offset == 0:
            n_distinct = np.bincount(
                keys // len(words.distinct), minlength=len(words.counts)
            )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return n_distinct, segment_sums(is_covered, words.bounds)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the statistics for each text, keyed by name in ``STATISTICS`` order."""
    words = Words.split(texts)
    data, byte_offsets = flatten_strings(words.distinct)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    counts = {
        name: words.total(
            segment_sums(np.isin(data, list(chars)), byte_offsets, np.int32)
        )
        for name, chars in CHARACTER_CLASSES.items()
    }
    is_doubled = words.codes == np.roll(words.codes, 1)
    is_doubled[words.bounds[:-1][words.counts > 0]] = False
    counts |= {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_doubled_words": segment_sums(is_doubled, words.bounds),
        "n_upper_words": words.total(
            np.asarray(pc.utf8_is_upper(words.distinct)) & (lengths > 1)
        ),
        "n_short_words": words.total(lengths <= 3),
        "n_letterless_words": words.total(
            pc.match_substring_regex(words.distinct, r"^\PL+$")
        ),
    }
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(texts)
    counts["n_distinct_words"], counts["n_repeat_words"] = _count_repeats(words)
    return {name: counts[name] for name in STATISTICS}


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns for the full text, without a shuffle. All are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are
    split on line feeds, ignoring blank lines; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words in any 5-gram that occurs more than once in the text, including
    its first occurrence. ``n_doubled_words`` counts words equal to the previous word, and
    ``n_short_words`` counts words of at most three code points.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_computed_fields(
        docs,
        sanitize_text(text_col),
        lambda texts: to_struct_array(**measure(texts)),
        schema,
    )
