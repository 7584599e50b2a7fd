"""Voters (labelling functions): cheap, noisy, overlapping rules that either flag a text or abstain."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ringmeter.llm.batches import make_text_udf
from ringmeter.llm.toxicity.terms import STEM_WILDCARD, lookup_term_indices
from ringmeter.llm.words import tokenize_words

# Caps the number of distinct vote patterns at about one million, regardless of corpus size.
MAX_VOTERS = 20
_LEXICONS_PER_KIND = 3
_DENSITY_THRESHOLD = 0.005


class Lexicon(NamedTuple):
    """Flags a text if at least ``hits`` words match ``terms`` and they make up at least ``share`` of its words."""

    name: str
    terms: Sequence[str]
    hits: int = 1
    share: float = 0.0


class Pattern(NamedTuple):
    """Flags a text that contains a match for an RE2 regular expression."""

    name: str
    expression: str


Voter = Lexicon | Pattern

# Common abusive terms in English, German, French and Spanish, plus patterns for abusive phrases.
GENERAL_VOTERS: tuple[Voter, ...] = (
    Lexicon(
        "name_calling",
        "idiot idiots moron morons imbecile cretin loser losers jerk dumbass".split(),
    ),
    Lexicon(
        "contempt",
        "stupid dumb pathetic worthless disgusting scum vermin filth trash".split(),
    ),
    Lexicon(
        "profanity",
        "fuck fuck* shit bullshit asshole assholes bitch bastard cunt".split(),
    ),
    Lexicon(
        "other_languages",
        "arschloch dummkopf abschaum wichser connard salaud salope abruti gilipollas cabrón pendejo".split(),
    ),
    Pattern(
        "personal_attack",
        r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a waste of|a piece of)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|strangle) you(?:rself)?|hope you die|deserves? to die)\b",
    ),
    Pattern("dismissal", r"(?i)\b(?:shut up|go to hell|screw you|nobody likes you)\b"),
    Pattern("masked_swearing", r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)"),
)


def build_lexicon_voters(terms: Sequence[str]) -> list[Lexicon]:
    """Build voters from toxic terms: small word and stem lexicons, plus match count and density rules."""
    stems = [term for term in terms if term.endswith(STEM_WILDCARD)]
    words = [term for term in terms if not term.endswith(STEM_WILDCARD)]
    voters = [
        Lexicon(f"{kind}_{shard + 1}", kind_terms[shard::_LEXICONS_PER_KIND])
        for kind, kind_terms in (("words", words), ("stems", stems))
        for shard in range(_LEXICONS_PER_KIND)
    ]
    for kind, kind_terms in (("words", words), ("terms", terms)):
        voters += [
            Lexicon(f"repeated_{kind}", kind_terms, hits=2),
            Lexicon(f"dense_{kind}", kind_terms, 2, _DENSITY_THRESHOLD),
        ]
    return [voter for voter in voters if voter.terms]


def lexicon_terms(voters: Sequence[Voter]) -> list[str]:
    """Return the distinct terms across all lexicon voters."""
    return list(
        dict.fromkeys(
            term
            for voter in voters
            if isinstance(voter, Lexicon)
            for term in voter.terms
        )
    )


def vote_bitmask(text: Column, voters: Sequence[Voter]) -> Column:
    """Return a bitmask of the votes on each text, where bit i is set if voter i flags it."""
    if len(voters) > MAX_VOTERS:
        raise ValueError(f"there may be at most {MAX_VOTERS} voters, got {len(voters)}")
    terms = lexicon_terms(voters)

    def apply_voters(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        term_indices = lookup_term_indices(words.distinct, terms)
        in_any_lexicon = (term_indices < len(terms)).any(axis=0)[words.codes]
        text_indices = words.owners()[in_any_lexicon]
        term_indices = term_indices[:, words.codes[in_any_lexicon]]

        bitmasks = np.zeros(len(texts), np.int64)
        for bit, voter in enumerate(voters):
            if isinstance(voter, Pattern):
                flags = pc.match_substring_regex(texts, voter.expression).to_numpy(
                    zero_copy_only=False
                )
            else:
                in_lexicon = np.isin(
                    term_indices, np.flatnonzero(np.isin(terms, voter.terms))
                ).any(axis=0)
                match_counts = np.bincount(
                    text_indices[in_lexicon], minlength=len(texts)
                )
                flags = (match_counts >= voter.hits) & (
                    match_counts >= voter.share * words.counts()
                )
            bitmasks |= flags.astype(np.int64) << bit
        return pa.array(bitmasks)

    return make_text_udf(apply_voters, "long")(text)
