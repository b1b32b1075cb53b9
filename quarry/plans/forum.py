"""Question-and-answer jobs over forum posts (post_id, post_type, parent_id, posted_on,
body). Questions have post_type 'question'; answers have post_type 'answer' and name
their question in parent_id. Rows with the same post_id are copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import cogroup_lists
from quarry.sources.sinks import delivers, write_text
from quarry.sources.tables import read_table


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_type") == "question")


def answers(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_type") == "answer")


def questions_with_answers(posts: DataFrame) -> DataFrame:
    """Per question id: its question bodies and its answer bodies, as sorted lists.

    Ids named only by answers (orphans) and questions without answers are kept;
    a side with nothing gets an empty list.
    """
    q = questions(posts).select(F.col("post_id").alias("question_id"), "body")
    a = (answers(posts).where(F.col("parent_id").isNotNull())
         .select(F.col("parent_id").alias("question_id"), "body"))
    return cogroup_lists(q, a, "question_id", "body", "body", "questions", "answers")


def unanswered_questions(posts: DataFrame) -> DataFrame:
    """Questions no answer refers to, with their posting date."""
    q = questions(posts).select(F.col("post_id").alias("question_id"), "posted_on").distinct()
    referred = answers(posts).select(F.col("parent_id").alias("question_id"))
    return q.join(referred, "question_id", "left_anti")


def answer_counts(posts: DataFrame) -> DataFrame:
    """Distinct answers per question, zero for unanswered ones."""
    q = questions(posts).select(F.col("post_id").alias("question_id")).distinct()
    counts = (answers(posts).groupBy(F.col("parent_id").alias("question_id"))
              .agg(F.countDistinct("post_id").alias("answers")))
    return (q.join(counts, "question_id", "left")
            .select("question_id", F.coalesce("answers", F.lit(0)).cast("long").alias("answers")))


def orphan_answers(posts: DataFrame) -> DataFrame:
    """Answers whose question is missing (or not named at all)."""
    q = questions(posts).select(F.col("post_id").alias("parent_id"))
    return (answers(posts).select("post_id", "parent_id").distinct()
            .join(q, "parent_id", "left_anti").select("post_id", "parent_id"))


def write_questions_with_answers(result: DataFrame, path: str) -> None:
    """One JSON line per question id, bodies kept exactly."""
    write_text(result.select(F.to_json(F.struct(*result.columns)).alias("line")), path)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forum_posts")


@delivers(write_questions_with_answers)
def questions_with_answers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return questions_with_answers(_posts(spark, folder))


def unanswered_questions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return unanswered_questions(_posts(spark, folder))


def answer_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return answer_counts(_posts(spark, folder))


def orphan_answers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_answers(_posts(spark, folder))


# DuckDB SQL of the results over a view named forum_posts.

QUESTIONS_WITH_ANSWERS_SQL = """
WITH ids AS (
  SELECT post_id AS question_id FROM forum_posts WHERE post_type = 'question'
  UNION
  SELECT parent_id FROM forum_posts WHERE post_type = 'answer' AND parent_id IS NOT NULL)
SELECT i.question_id,
  coalesce((SELECT list_sort(list(q.body)) FROM forum_posts q
            WHERE q.post_type = 'question' AND q.post_id = i.question_id
              AND q.body IS NOT NULL), []::VARCHAR[]) AS questions,
  coalesce((SELECT list_sort(list(a.body)) FROM forum_posts a
            WHERE a.post_type = 'answer' AND a.parent_id = i.question_id
              AND a.body IS NOT NULL), []::VARCHAR[]) AS answers
FROM ids i
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT post_id AS question_id, posted_on FROM forum_posts q
WHERE post_type = 'question' AND NOT EXISTS (
  SELECT 1 FROM forum_posts a WHERE a.post_type = 'answer' AND a.parent_id = q.post_id)
"""

ANSWER_COUNTS_SQL = """
SELECT q.question_id, count(DISTINCT a.post_id) AS answers
FROM (SELECT DISTINCT post_id AS question_id FROM forum_posts WHERE post_type = 'question') q
LEFT JOIN forum_posts a ON a.post_type = 'answer' AND a.parent_id = q.question_id
GROUP BY q.question_id
"""

ORPHAN_ANSWERS_SQL = """
SELECT DISTINCT post_id, parent_id FROM forum_posts a
WHERE post_type = 'answer' AND (parent_id IS NULL OR parent_id NOT IN (
  SELECT post_id FROM forum_posts WHERE post_type = 'question'))
"""
