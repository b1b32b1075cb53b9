import itertools

from quarry.plans import baskets as B
from quarry.sources.tables import read_table
from tests.helpers import bag, frame, rows


def _review(i, product, user, score=5):
    # Made-up review rows for the test.
    return (i, product, user, "name, with comma", 0, 0, score, 1300000000 + i, "s", "t")


REVIEWS = [
    _review(1, "B1", "A1"), _review(2, "B3", "A1"), _review(3, "B5", "A1"), _review(4, "B4", "A1"),
    _review(5, "B1", "A2"), _review(6, "B3", "A2"), _review(7, "B5", "A2"),
    _review(8, "B1", "A3"), _review(9, "B3", "A3"), _review(10, "B5", "A3"),
    _review(11, "B3", "A3", 1),                    # same user and product again
    _review(11, "B3", "A3", 1),                    # exact copy
    _review(12, "B7", "A4", None),                 # one-item basket
]


def _brute_pairs(rows_):
    baskets = {}
    for r in rows_:
        baskets.setdefault(r[2], set()).add(r[1])
    counts = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return sorted([(a, b, n) for (a, b), n in counts.items()], key=repr)


def test_pairs_and_ranking(spark):
    df = frame(spark, "product_reviews", REVIEWS)
    assert bag(B.pair_counts(df)) == _brute_pairs(REVIEWS)
    assert rows(B.frequent_pairs(df)) == [("B1", "B3", 3), ("B1", "B5", 3), ("B3", "B5", 3)]
    assert rows(B.top_pairs(df, k=2)) == [("B1", "B3", 3), ("B1", "B5", 3)]
    assert bag(B.user_baskets(df)) == [("A1", ["B1", "B3", "B4", "B5"]), ("A2", ["B1", "B3", "B5"]),
                                       ("A3", ["B1", "B3", "B5"]), ("A4", ["B7"])]


def test_salted_pairing_equals_plain_pairing(spark, small_tables):
    df = read_table(spark, small_tables, "product_reviews")
    want = _brute_pairs([tuple(r) for r in df.select("id", "product_id", "user_id").collect()])
    assert bag(B.pair_counts(df, chunk=2)) == want
    assert bag(B.pair_counts(df)) == want
    frequent = [p for p in want if p[2] >= 2]
    assert bag(B.frequent_pairs(df, chunk=3)) == frequent


def test_review_stats_and_repeats(spark):
    df = frame(spark, "product_reviews", REVIEWS)
    stats = {r[0]: tuple(r[1:]) for r in B.product_review_stats(df).collect()}
    assert stats["B3"] == (4, 3, (5 + 5 + 5 + 1) / 4)
    assert stats["B7"] == (1, 1, None)
    assert rows(B.repeated_reviews(df)) == [("A3", "B3", 2)]


def test_review_helpfulness(spark):
    rows_ = [(1, "P", "u1", "n", 3, 4, 5, 0, None, "t"), (1, "P", "u1", "n", 3, 4, 5, 0, None, "t"),
             (2, "P", "u2", "n", 1, 4, 5, 0, None, "t"), (3, "P", "u3", "n", 5, 2, 5, 0, None, "t"),
             (4, "Q", "u1", "n", 0, 0, 5, 0, None, "t")]
    got = {r[0]: tuple(r[1:]) for r in B.review_helpfulness(frame(spark, "product_reviews", rows_)).collect()}
    assert got == {"P": (2, 0.5, 1), "Q": (0, None, 0)}
