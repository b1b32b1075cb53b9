from quarry.plans import viewing as V
from tests.helpers import bag, frame

MOVIES = [("m1", "Comedy Night", "Comedy"), ("m2", "Dark, Deep", "Horror"),
          ("m3", "No Genre", None), ("m2", "Dark, Deep", "Horror")]  # m2 listed twice


def _watch(user, movie, n=1):
    return [(user, movie, "202406010113", "202406010322")] * n


def test_profiles_and_genres(spark):
    watched = (_watch("u1", "m1", 2) + _watch("u1", "m2", 1)          # 2 liked, 2 unliked (m2 x2)
               + _watch("u2", "m1", 5) + _watch("u2", "m3", 1)        # no preferences
               + _watch("u3", "m9", 4)                                 # unknown movie only
               + _watch("u4", "m2", 2) + _watch("u4", "m1", 1))       # likes Horror
    prefs = [("u1", "Comedy"), ("u1", "Comedy"), ("u4", "Horror"), ("u4", "horror")]
    args = (frame(spark, "watched_movies", watched), frame(spark, "movies", MOVIES),
            frame(spark, "preferences", prefs))
    assert bag(V.misleading_profiles(*args)) == [("u2", 6, 6)]
    assert bag(V.misleading_genres(*args)) == [("u2", "Comedy", 5)]
    assert bag(V.misleading_genres(*args, min_views=6)) == []
    assert bag(V.user_genre_views(*args)) == [
        ("u1", "Comedy", 2, True), ("u1", "Horror", 2, False), ("u2", "Comedy", 5, False),
        ("u4", "Comedy", 1, False), ("u4", "Horror", 4, True)]
    assert bag(V.unknown_movie_views(args[0], args[1])) == [
        ("u3", "m9", "202406010113", "202406010322")] * 4


def test_genre_users_are_profile_users(spark, small_tables):
    from quarry.sources.tables import read_table
    args = [read_table(spark, small_tables, t) for t in ("watched_movies", "movies", "preferences")]
    profiles = {r[0] for r in V.misleading_profiles(*args).collect()}
    genres = {r[0] for r in V.misleading_genres(*args).collect()}
    assert genres <= profiles and profiles


def test_viewing_time_skips_bad_intervals(spark):
    watched = [("u1", "m1", "202406010100", "202406010230"),   # 90 minutes
               ("u1", "m1", "202406010300", "202406010200"),   # ends before it starts
               ("u1", "m1", "202406010300", None),             # no end
               ("u1", "m1", "2024O6010300", "202406010400"),   # malformed (letter O)
               ("u1", "m2", "202403302330", "202403310130"),   # across midnight: 120
               ("u1", "m9", "202406010100", "202406010130")]   # unknown movie
    movies = [("m1", "A", "Comedy"), ("m1", "A", "Comedy"), ("m2", "B", "Horror")]
    got = bag(V.viewing_time_per_genre(frame(spark, "watched_movies", watched),
                                       frame(spark, "movies", movies)))
    assert got == [("u1", "Comedy", 4, 1, 90), ("u1", "Horror", 1, 1, 120)]
