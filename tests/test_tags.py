from collections import Counter, defaultdict

from encore.plans import insights, movies


def _inputs(spark, sf):
    titles = spark.read.parquet(f"{sf}/title_basics.parquet")
    tmdb = spark.read.parquet(f"{sf}/tmdb.parquet")
    links = spark.read.parquet(f"{sf}/links.parquet")
    movie = movies.build_movie(titles, tmdb)
    # Made-up genome tags and scores for the test: three tags over every linked film.
    tags = spark.createDataFrame([(1, "war"), (2, "history"), (3, "noir")], "tagId long, tag string")
    scores = links.selectExpr("movieId", "explode(array(1, 2, 3)) AS tagId").selectExpr(
        "movieId", "tagId", "((movieId * 7 + tagId * 13) % 100) / 100.0 AS relevance")
    return movie, tags, scores, links


def test_tag_and_theme_reports_match_brute_force(spark, sf):
    movie, tags, scores, links = _inputs(spark, sf)
    tag = movies.build_tag(scores, tags, links, movie)
    films = {r.tconst: r.start_year for r in movie.select("tconst", "start_year").distinct().collect()}
    number = {int(t[2:]): t for t in films if t.startswith("tt") and t[2:].isdigit()}
    names = {r.tagId: r.tag for r in tags.collect()}
    by_movie = {r.movieId: r.imdbId for r in links.collect()}
    movie_rows = Counter(r.tconst for r in movie.select("tconst", "start_year").collect())
    want = Counter()
    for r in scores.collect():
        t = number.get(by_movie.get(r.movieId))
        if t is not None:
            want[(t, names[r.tagId], round(float(r.relevance), 6))] += movie_rows[t]
    got = Counter((r.tconst, r.tag, round(r.relevance, 6)) for r in tag.collect())
    assert got == want and got

    per_year = defaultdict(int)
    for (t, name, _), n in want.items():
        if name in ("war", "history"):
            per_year[films[t]] += n
    got = {r.start_year: r.movies_count for r in insights.theme_per_year(tag, movie, ("war", "history")).collect()}
    assert got == dict(per_year)

    rating = movies.build_rating(movie, spark.read.parquet(f"{sf}/title_ratings.parquet"),
                                 spark.read.parquet(f"{sf}/tmdb.parquet"),
                                 spark.read.parquet(f"{sf}/ml_ratings.parquet"), links)
    themed = {t for (t, name, rel), _ in want.items() if name in ("war", "history") and rel >= 0.5}
    years = defaultdict(set)
    for t in themed:
        years[int(films[t]) if films[t] is not None else None].add(t)
    got = {r.start_year: r.films for r in insights.theme_ratings(tag, movie, rating, ("war", "history")).collect()}
    assert got == {y: len(ts) for y, ts in years.items()}
