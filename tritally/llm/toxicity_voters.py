"""Toxicity voters (labelling functions): hand-written lexicons and patterns, and lexicons mined from labelled texts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.terms import (
    TERM_KINDS,
    TermOccurrences,
    get_term_kinds,
    select_discriminative_terms,
    encode_word_terms,
)
from tritally.llm.text import chunk_batches

# Common abusive terms in English, German, French and Spanish.
LEXICONS = {
    "insults": """
        idiot idiots moron morons imbecile cretin loser losers jerk dumbass
        dummkopf trottel vollidiot crétin abruti imbécile idiota imbécil gilipollas""",
    "contempt": """
        stupid dumb pathetic worthless disgusting despicable brainless
        dämlich erbärmlich widerlich stupide minable débile estúpido patético asqueroso""",
    "dehumanising": "scum scumbag vermin filth subhuman abschaum gesindel vermine racaille escoria",
    "profanity": """
        fuck fucking shit bitch asshole bastard
        scheiße arschloch merde putain connard mierda cabrón joder""",
}

# RE2 patterns for abuse that single-word lookups cannot detect.
PATTERNS = {
    "personal_attack": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:fool|joke|disgrace|waste of|ugly|useless)",
    "threat": r"\bi(?:'ll| will|'m going to) (?:kill|hurt|beat|destroy) you\b|\bhope you die\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masked_abuse": r"\b(?:f[*#@]+c?k|sh[1!*]t|b[1!*]tch|a[$5]{2}hole|1d[i1][o0]t|id[1!][o0]t|m0r[o0]n|stup[1!]d)\b",
}

_MIN_TOXIC_FRACTION = 0.9
_MIN_STRENGTH = 5.0
# A text only contributes terms whose strength is at least this fraction of its strongest term's.
_RELATIVE_STRENGTH = 0.5
_MENTIONS_PER_KIND = 3
_MIN_MENTIONS = 2


class Lexicon(NamedTuple):
    """A term list that flags texts containing at least `least` distinct terms from it."""

    terms: np.ndarray
    least: int = 1


@dataclass(frozen=True)
class Voters:
    """Lexicons and regex patterns, keyed by name. A pattern flags any text that contains a match."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    @classmethod
    def by_hand(
        cls,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> Voters:
        """Build voters from patterns and hand-written lexicons of whitespace-separated lowercase words."""
        return cls(
            {
                name: Lexicon(encode_word_terms(words.split()))
                for name, words in lexicons.items()
            },
            patterns,
        )

    @property
    def names(self) -> list[str]:
        """The names of all voters."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> pd.Index:
        """The distinct terms across all lexicons."""
        term_arrays = [
            np.empty(0, np.int64),
            *(lexicon.terms for lexicon in self.lexicons.values()),
        ]
        return pd.Index(np.unique(np.concatenate(term_arrays)))

    def vote(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return a mask of the flagged texts for each voter."""
        rows, columns, terms = TermOccurrences.of(texts, self.terms)
        flags = {
            name: np.bincount(
                rows[terms.isin(lexicon.terms)[columns]], minlength=len(texts)
            )
            >= lexicon.least
            for name, lexicon in self.lexicons.items()
        }
        return flags | self.match(texts)

    def match(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return a match mask for each pattern. Most texts match none, so a combined regex prefilters them."""

        def find_matches(pattern: str, strings: pa.Array) -> np.ndarray:
            return np.flatnonzero(
                pc.match_substring_regex(strings, pattern, ignore_case=True).fill_null(
                    False
                )
            )

        candidates = find_matches(
            "|".join(f"(?:{pattern})" for pattern in self.patterns.values()), texts
        )
        matches = {
            name: candidates[find_matches(pattern, texts.take(candidates))]
            for name, pattern in self.patterns.items()
        }
        return {
            name: np.bincount(indices, minlength=len(texts)) > 0
            for name, indices in matches.items()
        }


def mine_lexicons(labelled_df: DataFrame, toxic_df: DataFrame) -> dict[str, Lexicon]:
    """Mine lexicons from `labelled_df`, given a bounded sample of its toxic texts in `toxic_df`.

    A rare benign word looks toxic when it appears in many duplicates of a toxic text. To limit this, each toxic text
    contributes only its top few terms of each kind, and a term must be contributed at least twice.
    """
    term_strengths = select_discriminative_terms(
        labelled_df, _MIN_TOXIC_FRACTION, _MIN_STRENGTH, among=toxic_df
    )

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows, columns, _ = TermOccurrences.of(chunk["text"], term_strengths.index)
            terms = term_strengths.index.to_numpy()[columns]
            strengths = term_strengths.to_numpy()[columns]
            max_strengths = np.zeros(chunk.num_rows)
            np.maximum.at(max_strengths, rows, strengths)
            group_keys = rows * len(TERM_KINDS) + get_term_kinds(terms)
            order = np.lexsort((columns, group_keys))
            top_k = order[
                np.arange(len(order))
                - np.searchsorted(group_keys[order], group_keys[order])
                < _MENTIONS_PER_KIND
            ]
            yield pa.record_batch(
                {
                    "term": terms[
                        top_k[
                            strengths[top_k]
                            >= _RELATIVE_STRENGTH * max_strengths[rows[top_k]]
                        ]
                    ]
                }
            )

    mention_counts = (
        toxic_df.select("text")
        .mapInArrow(select_top_terms, "term long")
        .groupBy("term")
        .count()
    )
    terms = np.sort(
        mention_counts.where(F.col("count") >= _MIN_MENTIONS)
        .toArrow()["term"]
        .to_numpy()
    )
    by_kind = {
        f"mined_{kind}": Lexicon(terms[get_term_kinds(terms) == kind_id])
        for kind_id, kind in enumerate(TERM_KINDS)
    }
    return by_kind | {
        "mined_any": Lexicon(terms),
        "mined_two_words": Lexicon(by_kind["mined_word"].terms, least=2),
    }
