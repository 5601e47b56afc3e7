"""The trained tagger against the spelling rules, on sentences written and tagged for the test."""

from pyspark.sql import functions as F

from tern.plans import posts, tagger

# Each token is followed by its Penn Treebank tag.
TRAINING = """
The/DT old/JJ train/NN leaves/VBZ Lisbon/NNP at/IN noon/NN ./.
We/PRP took/VBD the/DT night/NN bus/NN to/TO Porto/NNP ./.
Cheap/JJ hotels/NNS fill/VBP up/RP early/RB in/IN June/NNP ./.
She/PRP books/VBZ a/DT small/JJ room/NN near/IN the/DT port/NN ./.
They/PRP visit/VBP three/CD museums/NNS in/IN Madrid/NNP ./.
Trains/NNS are/VBP slow/JJ but/CC cheap/JJ ./.
The/DT guide/NN speaks/VBZ good/JJ French/NNP ./.
He/PRP lost/VBD his/PRP$ bag/NN at/IN the/DT station/NN ./.
Our/PRP$ flight/NN lands/VBZ in/IN Oslo/NNP at/IN six/CD ./.
Travel/NN is/VBZ easy/JJ with/IN a/DT light/JJ bag/NN ./.
You/PRP need/VBP a/DT visa/NN for/IN a/DT long/JJ stay/NN ./.
Visitors/NNS like/VBP the/DT quiet/JJ beach/NN ./.
I/PRP saw/VBD old/JJ ships/NNS in/IN the/DT harbour/NN ./.
The/DT ferry/NN crosses/VBZ the/DT bay/NN twice/RB ./.
Maria/NNP sells/VBZ fresh/JJ fish/NN near/IN the/DT bridge/NN ./.
My/PRP$ sister/NN drives/VBZ a/DT red/JJ car/NN ./.
Storms/NNS closed/VBD the/DT airport/NN ./.
Small/JJ towns/NNS have/VBP good/JJ food/NN ./.
Anna/NNP walked/VBD to/TO the/DT castle/NN ./.
The/DT road/NN is/VBZ steep/JJ and/CC narrow/JJ ./.
Guests/NNS sleep/VBP well/RB in/IN this/DT hotel/NN ./.
We/PRP waited/VBD two/CD hours/NNS at/IN the/DT border/NN ./.
Tickets/NNS cost/VBP ten/CD euros/NNS ./.
Food/NN was/VBD cold/JJ on/IN the/DT plane/NN ./.
The/DT river/NN runs/VBZ through/IN Vienna/NNP ./.
They/PRP missed/VBD the/DT last/JJ boat/NN ./.
Buses/NNS stop/VBP near/IN the/DT market/NN ./.
Peter/NNP knows/VBZ a/DT cheap/JJ hostel/NN in/IN Rome/NNP ./.
Luggage/NN goes/VBZ in/IN the/DT back/NN ./.
It/PRP rained/VBD all/DT week/NN in/IN Bergen/NNP ./.
"""
HELD_OUT = """
The/DT slow/JJ ferry/NN leaves/VBZ Rome/NNP at/IN six/CD ./.
Hotels/NNS near/IN the/DT station/NN are/VBP cheap/JJ ./.
She/PRP waited/VBD at/IN the/DT old/JJ bridge/NN ./.
Trains/NNS stop/VBP in/IN Vienna/NNP ./.
Food/NN in/IN Porto/NNP is/VBZ good/JJ ./.
We/PRP saw/VBD three/CD red/JJ buses/NNS ./.
Small/JJ boats/NNS cross/VBP the/DT bay/NN ./.
Anna/NNP books/VBZ a/DT quiet/JJ room/NN ./.
Visitors/NNS need/VBP a/DT visa/NN ./.
He/PRP missed/VBD the/DT night/NN train/NN to/TO Lisbon/NNP ./.
"""


def _tagged(spark, text):
    sentences = [[token.rsplit("/", 1) for token in line.split()] for line in text.strip().splitlines()]
    return spark.createDataFrame([([t for t, _ in s], [g for _, g in s]) for s in sentences], "tokens array<string>, tags array<string>")


def test_trained_tagger_beats_the_spelling_rules(spark):
    model, held_out = tagger.train(_tagged(spark, TRAINING)), _tagged(spark, HELD_OUT)
    rules = held_out.select(F.explode(F.arrays_zip(F.transform("tokens", posts.rule_tag).alias("found"), "tags")).alias("t"))
    by_rules = rules.agg(F.avg((F.col("t.found") == F.col("t.tags")).cast("int"))).first()[0]
    assert tagger.accuracy(model, held_out) > max(0.85, by_rules + 0.1)
    assert model.tag_sentences()([[], ["Zorvan", "sleeps", "."]]) == [[], ["NNP", "VBZ", "."]]


def test_viterbi_finds_the_likeliest_tags(spark):
    import itertools

    import numpy as np

    random = np.random.default_rng(1)
    model = tagger.Tagger("abc", random.normal(size=3), random.normal(size=(3, 3)), {f"={w}": random.normal(size=3) for w in "xyz"})
    for words in itertools.product("xyz", repeat=4):
        def score(path):
            return model.first[path[0]] + sum(model.follows[p, q] for p, q in zip(path, path[1:])) + sum(model.clues[f"={w}"][t] for w, t in zip(words, path))

        best = max(itertools.product(range(3), repeat=4), key=score)
        assert model.tag_sentences()([list(words)]) == [["abc"[t] for t in best]]


def test_training_on_nothing(spark):
    model = tagger.train(_tagged(spark, TRAINING).limit(0))
    assert model.tags == [] and tagger.accuracy(model, _tagged(spark, HELD_OUT).limit(0)) == 0
