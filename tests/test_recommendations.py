"""Association rules against counting all sets, and recommendations on small histories."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from quarry.plans.recommendations import movie_recommendations, product_association_rules
from tests.helpers import frame


def _reviews(spark, baskets):
    return frame(spark, "product_reviews", [
        (i, p, u, "n", 0, 0, 5, 0, None, "t")
        for i, (u, items) in enumerate(baskets.items()) for p in items])


def test_rules_equal_counting_every_set(spark):
    baskets = {f"u{i}": [p for k, p in enumerate(["a", "B", "c", "é", "d"]) if (i * (k + 3)) % 7 < 4]
               for i in range(40)}
    baskets["u1"] = baskets["u1"] * 2  # repeated reviews count once
    held = {}
    for items in baskets.values():
        for n in range(1, 6):
            for chosen in combinations(sorted(set(items)), n):
                held[chosen] = held.get(chosen, 0) + 1
    users = sum(1 for items in baskets.values() if items)
    expected = {}
    for chosen, n in held.items():
        for last in chosen if len(chosen) > 1 and n >= 5 else ():
            rest = tuple(p for p in chosen if p != last)
            if n / held[rest] >= 0.5:
                expected[rest, last] = (n, n / held[rest], n / held[rest] / (held[last,] / users))
    found = {(tuple(r.antecedent), r.consequent): (r.holders, r.confidence, r.lift)
             for r in product_association_rules(_reviews(spark, baskets), min_confidence=0.5).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for rule, values in expected.items():
        assert found[rule] == pytest.approx(values)


def test_rules_without_reviews(spark):
    assert product_association_rules(_reviews(spark, {})).collect() == []


def test_recommendations_hide_the_latest_movie_and_skip_seen_ones(spark):
    movies = frame(spark, "movies", [(f"m{i}", "t", "g") for i in range(4)] + [("m0", "t", "g")])
    views = [("a", "m0", "1"), ("a", "m1", "3"), ("a", "m1", "9"), ("a", "m2", "3"), ("a", "gone", "9"),
             ("b", "m1", "1"), ("b", "m2", "1"), ("b", "m3", "2"), ("c", "m3", "1")]
    watched = frame(spark, "watched_movies", [(u, m, s, s) for u, m, s in views])
    found = sorted(map(tuple, movie_recommendations(watched, movies).collect()))
    # Hidden: m1 of a (tie with m2), m3 of b. The only movie of c stays visible.
    assert found == [("a", 1, "m1", "m1"), ("a", 2, "m3", "m1"),
                     ("b", 1, "m0", "m3"), ("b", 2, "m3", "m3")]


def test_recommendations_reach_rarely_watched_movies_of_a_favourite_genre(spark):
    genres = {f"m{i:03}": "common" if i < 130 else "rare" if i < 150 else None for i in range(155)}
    views = {f"u{k}": [m for m, g in genres.items() if g == "common"] for k in range(3)}
    views |= {"fan": [f"m{i}" for i in range(130, 138)], "other": [f"m{i}" for i in range(134, 155)], "new": ["m001", "m140"]}
    watched = frame(spark, "watched_movies", [(u, m, f"{i:03}", "") for u, seen in views.items() for i, m in enumerate(seen)])
    movies = frame(spark, "movies", [(m, "t", g) for m, g in genres.items()])
    found = {}
    for r in sorted(movie_recommendations(watched, movies).collect()):
        found.setdefault(r["user_id"], []).append(r["movie_id"])
    known = {u: seen[:-1] for u, seen in views.items()}
    viewers = Counter(m for seen in known.values() for m in seen)
    for user, seen in known.items():
        liked = Counter(genres[m] for m in seen if genres[m])
        ranked = sorted(viewers.keys() - set(seen), key=lambda m: (-viewers[m] * (liked[genres[m]] + 1), -viewers[m], m))
        assert found[user] == ranked[:10], user
    assert "m139" in found["fan"]


def test_recommendations_without_views(spark):
    empty = movie_recommendations(frame(spark, "watched_movies", []), frame(spark, "movies", []))
    assert empty.collect() == []
