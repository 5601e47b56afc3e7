"""A part-of-speech tagger that is trained on tagged sentences.

It is a hidden Markov model: tags follow each other with certain chances, and
each token speaks for some tags, by itself if it is known, else by its
shape and its last letters.  Training only counts, which tasks do for their own
sentences; the counts are then added up.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks unpickle this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Marks the place before the first token of a sentence.
START = "<start>"


def clues_of(token: str) -> list[str]:
    """What speaks for a token's tag, the most special first: itself, its shape with its last letters, its shape."""
    shape = "9" if any(c.isdigit() for c in token) else "." if not any(c.isalpha() for c in token) else ""
    shape = shape or ("AA" if token.isupper() and len(token) > 1 else "Aa" if token[0].isupper() else "a")
    return [f"={token}", *[f"{shape}~{token[-n:].lower()}" for n in (3, 2, 1)], shape]


@dataclass(frozen=True)
class Tagger:
    """Tags, how likely each follows another, and how much each clue speaks for them, as logarithms."""

    tags: Sequence[str]
    first: np.ndarray
    follows: np.ndarray  # from the tag of the row to that of the column
    clues: dict[str, np.ndarray]

    def tag_sentences(self) -> Callable[[list[list[str]]], list[list[str]]]:
        """A function that tags the token lists of many sentences with their most likely tags."""
        tags, first, follows, clues = list(self.tags), self.first, self.follows, self.clues
        unknown = np.zeros(len(tags))

        def best(tokens: list[str]) -> list[str]:
            if not tokens:
                return []
            backs, score = [], first
            for place, token in enumerate(tokens):
                if place:
                    paths = score[:, None] + follows
                    backs.append(paths.argmax(axis=0))
                    score = paths.max(axis=0)
                score = score + next((clues[clue] for clue in clues_of(token) if clue in clues), unknown)
            path = [int(score.argmax())]
            for back in reversed(backs):
                path.append(int(back[path[-1]]))
            return [tags[i] for i in reversed(path)]

        return lambda sentences: [best(tokens) for tokens in sentences]


def _wider(clue: str) -> str:
    """The next more general clue."""
    if clue[0] == "=":
        return clues_of(clue[1:])[1]
    shape, end = clue.split("~", 1)
    return f"{shape}~{end[1:]}" if len(end) > 1 else shape


def train(tagged: DataFrame, most_clues: int = 100_000) -> Tagger:
    """A tagger from sentences with the arrays ``tokens`` and ``tags``.

    The model holds the ``most_clues`` most frequent clues.  Rarer words
    are then judged by their spelling.  Sentences without tokens count for nothing.
    """
    before = F.concat(F.array(F.lit(START)), F.col("tags"))
    cells = F.transform(F.arrays_zip("tokens", "tags", before.alias("before")), lambda c: F.struct(
        c["tokens"].alias("token"), c["tags"].alias("tag"), c["before"].alias("before")))
    tokens = tagged.select(F.inline(F.filter(cells, lambda c: c["token"].isNotNull() & c["tag"].isNotNull())))
    steps = tokens.groupBy("before", "tag").count().collect()
    tags = sorted({row.tag for row in steps})
    at = {tag: i for i, tag in enumerate([*tags, START])}
    moves = np.zeros((len(tags) + 1, len(tags)))
    for row in steps:
        moves[at[row.before], at[row.tag]] = row["count"]
    common = moves.sum(axis=0) / max(1.0, moves.sum())
    chances = np.log((moves + common) / (moves.sum(axis=1, keepdims=True) + 1))
    # Each distinct token is taken apart once.
    words = tokens.where("token != ''").groupBy("token", "tag").count()
    parts = F.udf(clues_of, "array<string>", useArrow=True)("token")
    counted = words.select("tag", "count", F.posexplode(parts).alias("level", "clue")).groupBy("level", "clue", "tag").agg(F.sum("count").alias("n"))
    by_clue = counted.groupBy("level", "clue").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("tags"))
    kept = by_clue.orderBy(F.desc("total"), F.desc("level"), "clue").limit(most_clues).collect()
    shares = {}
    for row in sorted(kept, key=lambda row: -row.level):
        own = np.array([row.tags.get(tag, 0) for tag in tags])
        # What a clue says is mixed with what the next more general one says, which counts like half a token.
        wider = shares.get(_wider(row.clue), common) if row.level < 4 else common
        shares[row.clue] = (own + 0.5 * wider) / (row.total + 0.5)
    clues = {clue: np.log(share) - np.log(common) for clue, share in shares.items()}
    return Tagger(tags, chances[-1], chances[:-1], clues)


def accuracy(tagger: Tagger, tagged: DataFrame) -> float:
    """The share of tokens of ``tagged`` that get the right tag; 0 without tokens."""
    tag = tagger.tag_sentences()

    def compare(batches):
        import pyarrow as pa

        for batch in batches:
            found, given = tag(batch["tokens"].to_pylist()), batch["tags"].to_pylist()
            pairs = [a == b for own, right in zip(found, given) for a, b in zip(own, right)]
            yield pa.RecordBatch.from_pydict({"hits": [sum(pairs)], "tokens": [len(pairs)]})

    hits, tokens = tagged.select("tokens", "tags").mapInArrow(compare, "hits long, tokens long").agg(F.sum("hits"), F.sum("tokens")).first()
    return (hits or 0) / (tokens or 1)
