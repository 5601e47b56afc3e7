"""Title tokens, the rule tagger and proper-noun counts against plain-Python versions."""

import re
import sys
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tern import schemas
from tern.plans import posts

# The batch tagger below runs in Python workers; ship this module by value so
# they need not import it from the folder they start in.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _posts(spark, titles):
    # Forum posts made up for the test.
    rows = [((None, 0, "f", str(i), 0, 0, t), "post") for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, schemas.POSTS)


def _python_tag(token, determiners=frozenset(posts.DETERMINERS), prepositions=frozenset(posts.PREPOSITIONS),
                conjunctions=frozenset(posts.CONJUNCTIONS), pronouns=frozenset(posts.PRONOUNS)):
    lower = token.lower()
    if re.fullmatch(r"[0-9]+([.,][0-9]+)*", token):
        return "CD"
    if not any(ch.isalnum() for ch in token):
        return "."
    if lower in determiners:
        return "DT"
    if lower == "to":
        return "TO"
    if lower in prepositions:
        return "IN"
    if lower in conjunctions:
        return "CC"
    if lower in pronouns:
        return "PRP"
    if token[0].isupper() and len(token) >= 4 and token.endswith("s") and token[1:-1].isalpha():
        return "NNPS"
    if token[0].isupper():
        return "NNP"
    for suffix, tag in (("ing", "VBG"), ("ed", "VBD"), ("ly", "RB"), ("s", "NNS")):
        if lower.endswith(suffix):
            return tag
    return "NN"


TITLES = [" a A a", "The Rivers of Paris", "walking slowly to 12 towns", "", "Zorisan :) and Mieth's cats",
          None, "Émile Ávila visited\tOslo"]


def test_word_count_keeps_empty_tokens_and_case(spark):
    got = {r.word: r["count"] for r in posts.title_word_count(_posts(spark, [" a A a"]), k=10).collect()}
    assert got == {"a": 2, "A": 1, "": 1}


def test_rule_tagger_matches_python(spark):
    annotated = posts.annotate_tokens(_posts(spark, TITLES)).collect()
    assert len(annotated) == len([t for t in TITLES if t is not None])
    for row in annotated:
        tokens = [t for t in re.split(r"\s+", row.text.strip()) if t]
        assert [p.metadata["word"] for p in row.pos] == tokens
        assert [p.result for p in row.pos] == [_python_tag(t) for t in tokens]


def test_proper_noun_count(spark):
    annotated = posts.annotate_tokens(_posts(spark, TITLES))
    got = {r.word: r["count"] for r in posts.proper_noun_count(annotated).collect()}
    expected = Counter(t for title in TITLES if title for t in re.split(r"\s+", title.strip())
                       if t and _python_tag(t) in ("NNP", "NNPS"))
    assert got == dict(expected)
    assert annotated.select(F.explode("pos")).count() > 0


def test_model_path_matches_rule_tagger(spark):
    df = _posts(spark, TITLES)

    def tag_batch(token_lists):
        return [[_python_tag(t) for t in tokens] for tokens in token_lists]

    by_model = {r.id: [(p.result, p.metadata["word"]) for p in r.pos]
                for r in posts.annotate_with_model(df, tag_batch).collect()}
    by_rules = {r.id: [(p.result, p.metadata["word"]) for p in r.pos] for r in posts.annotate_tokens(df).collect()}
    assert by_model == by_rules
