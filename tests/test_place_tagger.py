"""Places in titles: labels, decoding against all label sequences, and held-out places. Titles are made up for the tests."""

import random
from itertools import product

from speechlink.functions import place_tagger as P
from speechlink.plans.places import found_shares, listed_places, tagged_places, title_rows


def test_viterbi_equals_trying_all_labels():
    rng = random.Random(1)
    for _ in range(100):
        seen = P.clues([rng.choice(["name", "word", ","]) for _ in range(rng.randrange(1, 6))])
        weights = {(c, label): rng.uniform(-1, 1) for own in seen for c in own for label in range(3)} | {(a, b): rng.uniform(-1, 1) for a in range(3) for b in range(3)}
        score = lambda labels: sum(weights[c, x] for own, x in zip(seen, labels, strict=True) for c in own) + sum(weights[a, b] for a, b in zip([P.OUTSIDE, *labels], labels, strict=False))
        valid = [x for x in product(range(3), repeat=len(seen)) if all((a, b) not in P.NEVER for a, b in zip([P.OUTSIDE, *x], x, strict=False))]
        assert P.best_labels(weights, seen) == list(max(valid, key=score))


def test_new_places_of_several_words_are_found():
    known = {"rome", "new york", "санкт-петербург"}
    titles = ["Meeting with Mr Smith, Rome", "Speech on trade, New York, 3 May 2001", "On peace and war, again, New York", "Речь, Санкт-Петербург", "No place here", "A b, Rome, 1 June 1999"]
    weights = P.learn(titles * 5, known)
    assert P.mentions("Talks on gas, and oil, San Marino", weights) == [{"start": 23, "place": "San Marino"}]
    assert P.mentions("О мире,Тверь, 5 мая 2000", weights) == [{"start": 7, "place": "Тверь"}]
    assert P.mentions("", weights) == P.mentions("nothing, at all", weights) == []


def test_places_left_out_of_training_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = tagged_places(spark, folder)
    places = listed_places(spark, folder)
    shares = {r.known: r.found / r.mentions for r in found_shares(title_rows(spark, folder), found, places).collect()}
    assert shares[False] >= 0.8 and shares[True] >= 0.8
    names = {r.name for r in places.collect()}
    rows = found.collect()
    assert sum(" ".join(r.place.lower().split()) in names for r in rows) / len(rows) >= 0.8
    titles = {(r.speech_id, r.field): r.title for r in title_rows(spark, folder).collect()}
    assert all(titles[r.speech_id, r.field][r.start:].startswith(r.place) for r in rows)
