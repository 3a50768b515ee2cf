"""Order MinHash fingerprints, implemented with built-in Spark functions only.

Each k-mer is tagged with its occurrence number, so that repeats are distinct items. Each slot of
the fingerprint takes the few smallest items under a random permutation, sorts them by position and
hashes that tuple. Two texts match in a slot only if they share those items *and* their order, which
relates the match rate to edit distance (Marçais et al., "Locality-sensitive hashing for the edit
distance", 2019).

Sorting a text once per slot would be slow. Instead, each item is hashed to one slot per round until
every slot has enough candidates, which are ranked by round and then by hash (Dahlgaard et al.,
"Fast Similarity Sketching", 2017). A long text needs only one round, since candidates from later
rounds would not be selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from broadsheet.functions.sql import let, evaluate_once, quoted

SLOT_HEX_DIGITS = 4
# Each item is packed into a non-negative bigint: a 32-bit hash followed by its text position.
POSITION_BITS = 31
POSITION_MASK = f"{2**POSITION_BITS - 1}L"
HASH_MASK = f"{2**63 - 2**POSITION_BITS}L"
KEY_SPACE_SIZE = 2**32
# Oversampling factor: assignment stops once slots average this many times the items they need.
ARRIVALS = 6
SEPARATORS = {"word": r"[ \\x09-\\x0D]+", "character": ""}


def count_below(sorted_array: str, value: str) -> str:
    """Return SQL that counts a sorted array's elements less than ``value``, by binary search."""
    probe = "found + shiftleft(1, bit)"
    return (
        f"aggregate(sequence(int(log2(size({sorted_array}) + 1)), 0), 0, (found, bit) -> "
        f"if(get({sorted_array}, {probe} - 1) < {value}, {probe}, found))"
    )


def _sorted_kmers_sql(text: str, k: int, unit: str) -> str:
    """Return SQL for packed k-mers sorted by hash, then position.

    The last k - 1 k-mers of the text are shorter than k.
    """
    tokens = f"array_remove(split(coalesce({text}, ''), '{SEPARATORS[unit]}'), '')"
    kmer = ", ".join(f"get(symbols, i + {offset})" for offset in range(k))
    items = f"transform(symbols, (symbol, i) -> (xxhash64({kmer}) & {HASH_MASK}) | bigint(i))"
    return f"sort_array({let('symbols', tokens, items)})"


def _hash_occurrences_sql(kmers: str) -> str:
    """Return SQL that rehashes each repeated k-mer with its occurrence number."""
    kmer_hash = f"(item & {HASH_MASK})"
    occurrence = f"i - {count_below('kmers', kmer_hash)}"
    rehashed_item = f"(xxhash64({kmer_hash}, {occurrence}) & {HASH_MASK}) | (item & {POSITION_MASK})"
    items = f"transform(kmers, (item, i) -> if(get(kmers, i - 1) >= {kmer_hash}, {rehashed_item}, item))"
    return let("kmers", kmers, items)


def _assign_slots_sql(n_slots: int, tuple_size: int) -> str:
    """Return SQL for indices into ``items``, packed with keys and sorted by slot, round, hash."""
    keys_per_slot = KEY_SPACE_SIZE // n_slots
    slot = f"pmod(xxhash64(item & {HASH_MASK}, bigint(deal)), {n_slots})"
    rank = f"deal * deal_keys + shiftright(shiftright(item, 32) * deal_keys, {POSITION_BITS})"
    assignment = (
        f"shiftleft({slot} * {keys_per_slot}L + {rank}, {POSITION_BITS}) | bigint(i)"
    )
    n_rounds = f"ceil({ARRIVALS * tuple_size * n_slots} / size(items))"
    rounds = f"transform(sequence(0, {n_rounds} - 1), deal -> transform(items, (item, i) -> {assignment}))"
    return f"sort_array(flatten({let('deal_keys', f'{keys_per_slot}L DIV {n_rounds}', rounds)}))"


def _hash_slots_sql(items: str, n_slots: int, tuple_size: int) -> str:
    """Return SQL that hashes each slot's first distinct items, in text order, to hex digits."""
    start = count_below(
        "dealt", f"slot * {KEY_SPACE_SIZE // n_slots << POSITION_BITS}L"
    )
    assignments = f"slice(dealt, {start} + 1, {ARRIVALS * tuple_size})"
    candidates = f"transform({assignments}, card -> items[int(card & {POSITION_MASK})])"
    selected = f"slice(array_distinct({candidates}), 1, {tuple_size})"
    by_position = f"sort_array(transform({selected}, it -> array(it & {POSITION_MASK}, it & {HASH_MASK})))"
    slot_hash = f"xxhash64(slot, transform({by_position}, pair -> pair[1])) & {16**SLOT_HEX_DIGITS - 1}L"
    hex_digits = f"lpad(lower(hex({slot_hash})), {SLOT_HEX_DIGITS}, '0')"
    slots = (
        f"array_join(transform(sequence(0, {n_slots - 1}), slot -> {hex_digits}), '')"
    )
    fingerprint = let("dealt", _assign_slots_sql(n_slots, tuple_size), slots)
    empty_fingerprint = f"repeat('0', {n_slots * SLOT_HEX_DIGITS})"
    return let(
        "items", items, f"if(size(items) = 0, {empty_fingerprint}, {fingerprint})"
    )


def order_minhash(
    docs_df: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    k: int = 2,
    unit: str = "word",
    tuple_size: int = 2,
    n_slots: int = 64,
) -> DataFrame:
    """Add a column with each document's Order MinHash fingerprint in hex, without a shuffle.

    A k-mer is ``k`` consecutive words, or code points with ``unit="character"``, which suits very
    short texts and scripts without spaces. Identical texts have identical fingerprints. Null texts
    and texts with no tokens get an all-zero fingerprint.
    """
    if unit not in SEPARATORS or min(k, tuple_size, n_slots) < 1:
        raise ValueError(
            f"The sizes must be positive, and the unit one of {list(SEPARATORS)}"
        )
    fingerprint = _hash_slots_sql(
        _hash_occurrences_sql(_sorted_kmers_sql(quoted(text), k, unit)),
        n_slots,
        tuple_size,
    )
    passthrough_cols = [
        quoted(name) for name in docs_df.columns if name.lower() != output.lower()
    ]
    return docs_df.selectExpr(
        *passthrough_cols, f"{evaluate_once(fingerprint)} AS {quoted(output)}"
    )


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching slots in two fingerprint columns, or null if either is null.

    Similarity scales with the fraction of shared k-mers raised to the power of the tuple size, and
    drops further when the shared k-mers appear in a different order.
    """
    slot_bytes = SLOT_HEX_DIGITS // 2
    is_match = (
        f"substring(pair[0], i, {slot_bytes}) = substring(pair[1], i, {slot_bytes})"
    )
    n_matches = (
        f"size(filter(sequence(1, length(pair[0]), {slot_bytes}), i -> {is_match}))"
    )
    pair = f"array(unhex({quoted(left_col)}), unhex({quoted(right_col)}))"
    return expr(let("pair", pair, f"{n_matches} * {slot_bytes} / length(pair[1])"))
