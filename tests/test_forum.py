import datetime as dt

from quarry.plans import forum as Q
from tests.helpers import bag, frame

D = dt.date(2023, 1, 5)
# Made-up forum posts for the test.
POSTS = [
    ("Q1", "question", None, D, "why, exactly?"),
    ("Q1", "question", None, D, "why, exactly?"),           # copy
    ("A1", "answer", "Q1", D, 'because "it is", she said'),
    ("A2", "answer", "Q1", None, "line\nbreak"),
    ("A2", "answer", "Q1", None, "line\nbreak"),              # copy
    ("Q2", "question", None, None, None),                    # no body, unanswered
    ("A3", "answer", "Q9", D, "orphan"),
    ("A4", "answer", None, D, "no parent"),
]


def test_cogroup_keeps_both_sides(spark):
    df = frame(spark, "forum_posts", POSTS)
    got = {r[0]: (r[1], r[2]) for r in Q.questions_with_answers(df).collect()}
    assert got == {
        "Q1": (["why, exactly?", "why, exactly?"],
               ['because "it is", she said', "line\nbreak", "line\nbreak"]),
        "Q2": ([], []),
        "Q9": ([], ["orphan"]),
    }


def test_unanswered_counts_and_orphans(spark):
    df = frame(spark, "forum_posts", POSTS)
    assert bag(Q.unanswered_questions(df)) == [("Q2", None)]
    assert bag(Q.answer_counts(df)) == [("Q1", 2), ("Q2", 0)]
    assert bag(Q.orphan_answers(df)) == [("A3", "Q9"), ("A4", None)]
