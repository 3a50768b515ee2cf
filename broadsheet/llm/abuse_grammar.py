"""A weighted grammar for detecting abusive clauses, composed of five small transducers.

A lexicon maps tokens to symbols. The *threat* and *insult* transducers rewrite their matches as
``abuse``. The *target* transducer increases the weight of abuse directed at someone, and the
*negation* and *reported speech* transducers discount negated or quoted abuse. A single insult has
weight 1, "you idiot" 3 and "you are not an idiot" 0.15.
"""

from collections.abc import Iterable, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from broadsheet.llm.transducers import ArcTable, Transducer, compose

# General English words and punctuation for each symbol. All other tokens map to "word".
ENGLISH_WORD_LISTS = {
    "insult": """
        asshole bastard bitch brainless buffoon clown coward creep cretin degenerate disgusting
        dumb dumbass fool freak halfwit idiot idiotic idiots imbecile jackass jerk loser losers
        lowlife moron moronic morons nitwit pathetic prick repulsive scum scumbag slut stupid
        trash twat vermin vile whore worthless
    """,
    "violence": "beat choke destroy hurt kill murder punch rape shoot smash stab strangle torture",
    "doom": "bleed burn die hang rot suffer",
    "intent": "deserve gonna going i'll must shall should we'll will",
    "target": "thou y'all you you'll you're you've your yours yourself yourselves",
    "negation": """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not
        shouldn't wasn't weren't won't wouldn't
    """,
    "report": """
        alleged called calling calls claimed claims posted quoted quotes reported said says
        shouted told tweeted writes wrote yelled
    """,
    "speaker": "i we",
    "quote": '" “ ” „ « »',
    "pause": ", :",
    "end": ". ! ? ; but",
}
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
TOKEN_PATTERN = regex.compile(rf'{WORD_PATTERN}|["“”„«»,:.!?;\n]')
# A lexicon entry with this suffix matches any longer word that starts with the stem.
SUFFIX_WILDCARD = "+"
CLAUSE_ENDS = frozenset({"end", "line", "match"})

THREAT_WEIGHT = 3.0
INTENT_WEIGHT = 2.0
TARGET_WEIGHT = 3.0
NEGATED_WEIGHT, REPORTED_WEIGHT = 0.05, 0.05
# Number of following tokens in a word's scope, and the maximum insults counted per clause.
THREAT_REACH = 2
TARGET_REACH = 5
NEGATION_REACH = 5
MAX_INSULTS = 4


def _decay_scope(scope: int, symbol: str) -> int:
    """Decrement the remaining scope by one token, or reset it to 0 at a clause boundary."""
    return 0 if symbol in CLAUSE_ENDS else max(scope - 1, 0)


def _threat_step(state: tuple[int, int, int], symbol: str):
    """Match threats of violence ("will kill you") and wishes of harm ("you should die")."""
    intent_scope, violence_scope, target_scope = state
    if symbol == "target" and violence_scope:
        return (
            (0, 0, 0),
            "abuse",
            THREAT_WEIGHT * (INTENT_WEIGHT if intent_scope else 1.0),
        )
    if symbol == "doom" and target_scope and intent_scope:
        return (0, 0, 0), "abuse", INTENT_WEIGHT
    next_state = (
        THREAT_REACH + 1 if symbol == "intent" else _decay_scope(intent_scope, symbol),
        THREAT_REACH if symbol == "violence" else _decay_scope(violence_scope, symbol),
        THREAT_REACH + 2 if symbol == "target" else _decay_scope(target_scope, symbol),
    )
    return next_state, symbol, 1.0


def _insult_step(seen: int, symbol: str):
    """Weight a clause by its insult count, capped at ``MAX_INSULTS``."""
    if symbol != "insult":
        return 0 if symbol in CLAUSE_ENDS else seen, symbol, 1.0
    n_insults = min(seen + 1, MAX_INSULTS)
    return n_insults, "abuse", n_insults / max(seen, 1)


def _target_step(state: tuple[str, int], symbol: str):
    """Upweight abuse with a target shortly before or after it, at most once per clause."""
    last_trigger, scope = state
    if last_trigger == "aimed":
        return ("", 0) if symbol in CLAUSE_ENDS else state, symbol, 1.0
    if symbol in ("abuse", "target"):
        if scope and last_trigger != symbol:
            return ("aimed", 0), symbol, TARGET_WEIGHT
        return (symbol, TARGET_REACH), symbol, 1.0
    scope = _decay_scope(scope, symbol)
    return (last_trigger if scope else "", scope), symbol, 1.0


def _apply_scope_discount(
    all_in_scope: bool | None, in_scope: bool, symbol: str, weight: float
):
    """Track whether all abuse in a clause is in scope, and if so apply ``weight`` at its end."""
    if symbol in CLAUSE_ENDS:
        return None, weight if all_in_scope else 1.0
    return (
        (in_scope and all_in_scope is not False) if symbol == "abuse" else all_in_scope
    ), 1.0


def _negation_step(state: tuple[int, bool | None], symbol: str):
    """Discount negated abuse. Negation scope is the next few tokens, up to a comma or colon."""
    scope, all_in_scope = state
    all_in_scope, weight = _apply_scope_discount(
        all_in_scope, scope > 0, symbol, NEGATED_WEIGHT
    )
    scope = {"negation": NEGATION_REACH, "pause": 0}.get(
        symbol, _decay_scope(scope, symbol)
    )
    return (scope, all_in_scope), symbol, weight


def _reported_speech_step(state: tuple[bool, bool, bool, bool | None], symbol: str):
    """Discount quoted or reported abuse.

    An unclosed quote ends at the line break. A reporting verb applies to the rest of the clause
    ("she said"), unless it is in the first person ("I said").
    """
    in_quote, in_report, after_speaker, all_in_scope = state
    all_in_scope, weight = _apply_scope_discount(
        all_in_scope, in_quote or in_report, symbol, REPORTED_WEIGHT
    )
    in_quote = symbol != "line" and in_quote != (symbol == "quote")
    starts_report = symbol == "report" and not after_speaker
    in_report = symbol not in CLAUSE_ENDS and (in_report or starts_report)
    return (in_quote, in_report, symbol == "speaker", all_in_scope), symbol, weight


def _accept_step(abusive: bool, symbol: str):
    """Emit ``match`` at the end of a clause that contains abuse."""
    if symbol in CLAUSE_ENDS:
        return False, "match" if abusive else symbol, 1.0
    return abusive or symbol == "abuse", symbol, 1.0


GRAMMAR = compose(
    Transducer((0, 0, 0), _threat_step),
    Transducer(0, _insult_step),
    Transducer(("", 0), _target_step),
    Transducer((0, None), _negation_step),
    Transducer((False, False, False, None), _reported_speech_step),
    Transducer(False, _accept_step),
)


class Lexicon:
    """Maps lowercase tokens to symbols using word lists and optional additional insults."""

    def __init__(
        self,
        word_lists: Mapping[str, str] = ENGLISH_WORD_LISTS,
        insults: Iterable[str] = (),
    ):
        insults = list(insults)
        self.stems = tuple(
            entry[:-1] for entry in insults if entry.endswith(SUFFIX_WILDCARD)
        )
        self.symbols = {
            entry: "insult" for entry in insults if not entry.endswith(SUFFIX_WILDCARD)
        }
        for symbol, words in word_lists.items():
            self.symbols |= dict.fromkeys(words.split(), symbol)
        self.symbols["\n"] = "line"

    def symbol(self, token: str) -> str:
        """Return the token's symbol. Exact matches take precedence over insult stems."""
        return self.symbols.get(
            token, "insult" if token[:-1].startswith(self.stems) else "word"
        )

    def may_match(self, lowercase_texts: pa.Array) -> np.ndarray:
        """Flag texts with an insult, or both a target and a harm word. Only these can match."""

        def contains_any(*symbols: str, stems: Iterable[str] = ()) -> np.ndarray:
            words = [word for word, symbol in self.symbols.items() if symbol in symbols]
            alternatives = [rf"\Q{word}\E(?:[^a-z]|$)" for word in words] + [
                rf"\Q{s}\E" for s in stems
            ]
            pattern = f"(?:^|[^a-z])(?:{'|'.join(alternatives)})"
            return np.asarray(pc.match_substring_regex(lowercase_texts, pattern))

        return contains_any("insult", stems=self.stems) | contains_any(
            "target"
        ) & contains_any("violence", "doom")


def find_abusive_clauses(
    texts: pa.Array, lexicon: Lexicon
) -> list[list[tuple[int, int, float]]]:
    """Return each text's abusive clauses as ``(start, end, weight)``, in 0-based code points."""
    arc_table = ArcTable(GRAMMAR)
    lookup_symbol = cache(lexicon.symbol)
    lowercase_texts = pc.replace_substring(pc.utf8_lower(texts), "’", "'")

    def match_clauses(text: str) -> list[tuple[int, int, float]]:
        segments = arc_table.segments(
            map(lookup_symbol, [*TOKEN_PATTERN.findall(text), "\n"]), CLAUSE_ENDS
        )
        matches = [
            (first, last, weight)
            for first, last, output, weight in segments
            if output == "match"
        ]
        spans = (
            [token.span() for token in TOKEN_PATTERN.finditer(text)] if matches else []
        )
        return [
            (spans[first][0], spans[last - 1][1], weight)
            for first, last, weight in matches
        ]

    candidate_mask = lexicon.may_match(lowercase_texts)
    return [
        match_clauses(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(lowercase_texts, candidate_mask, strict=True)
    ]
