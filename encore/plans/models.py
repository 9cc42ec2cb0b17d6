"""Learned scores: rating prediction and churn risk; and labels to learn from.

Both scores are trained and applied as Spark jobs. The rating model is a
regularised bias model (global mean plus shrunken film and user offsets),
fitted with three partially aggregated group-bys; the churn model is a
Spark ML logistic regression over per-user activity features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.relational import running_total, top_k_per_group
from encore.plans.activity import identified
from encore.session import checkpoint_root, use_utc
from encore.sources.tables import RawTables

MIN_RATING, MAX_RATING = 0.5, 5.0


def held_out(ratings: DataFrame) -> DataFrame:
    """The evaluation rows: (userId * 31 + movieId) mod 10 = 0."""
    return ratings.filter(F.pmod(F.col("userId") * 31 + F.col("movieId"), F.lit(10)) == 0)


def training(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.pmod(F.col("userId") * 31 + F.col("movieId"), F.lit(10)) != 0)


def fit_bias_model(train: DataFrame, film_shrink: float = 10.0, user_shrink: float = 15.0):
    """Global mean, per-film and per-user offsets, each shrunk toward zero by its count.

    Offsets are sums over counts plus a shrinkage constant, so sparse films
    and users lean on the global mean. Returns (global mean, film frame,
    user frame); the mean is one number brought to the driver.
    """
    r = F.col("rating").cast("double")
    mu = global_mean(train)
    films = train.groupBy("movieId").agg(
        (F.sum(r - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(film_shrink))).alias("b_film")
    )
    users = (
        train.join(films, "movieId")
        .groupBy("userId")
        .agg((F.sum(r - F.lit(mu) - F.col("b_film")) / (F.count(F.lit(1)) + F.lit(user_shrink))).alias("b_user"))
    )
    return mu, films, users


def global_mean(train: DataFrame) -> float:
    value = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    return float(value) if value is not None else (MIN_RATING + MAX_RATING) / 2


def predict_bias(rows: DataFrame, mu: float, films: DataFrame, users: DataFrame) -> DataFrame:
    """Predictions clipped to the rating scale; unseen films or users get no offset."""
    scored = rows.join(films, "movieId", "left").join(users, "userId", "left")
    raw = F.lit(mu) + F.coalesce("b_film", F.lit(0.0)) + F.coalesce("b_user", F.lit(0.0))
    return scored.withColumn("predicted", F.least(F.greatest(raw, F.lit(MIN_RATING)), F.lit(MAX_RATING))).drop(
        "b_film", "b_user"
    )


def rating_predictions(ratings: DataFrame) -> DataFrame:
    """Fit on the training rows, score every held-out row."""
    mu, films, users = fit_bias_model(training(ratings))
    return predict_bias(held_out(ratings), mu, films, users).select(
        "userId", "movieId", "timestamp", "rating", F.col("predicted").cast("double")
    )


def film_mean_baseline(ratings: DataFrame) -> DataFrame:
    """Each film's mean training rating (global mean for unseen films) for the held-out rows."""
    train = training(ratings)
    mu = global_mean(train)
    films = train.groupBy("movieId").agg(F.avg(F.col("rating").cast("double")).alias("film_mean"))
    return (
        held_out(ratings).join(films, "movieId", "left")
        .select("userId", "movieId", "rating", F.coalesce("film_mean", F.lit(mu)).alias("predicted"))
    )


def rmse(scored: DataFrame) -> DataFrame:
    return scored.agg(F.sqrt(F.avg((F.col("predicted") - F.col("rating").cast("double")) ** 2)).alias("rmse"))


# ---------------------------------------------------------------------------
# Churn.

CHURN_PAGES = ("Cancellation Confirmation",)
LEAKING_PAGES = ("Cancel", "Cancellation Confirmation")
FEATURE_PAGES = (
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert", "Error", "Help",
    "Settings", "Upgrade", "Downgrade", "Home", "Logout",
)


def user_activity_features(events: DataFrame) -> DataFrame:
    """One row per identified user: activity counts and rates, plus the churn label.

    Cancellation pages set the label and are kept out of the features.
    Counts are combined per (user, session) first and then per user, so a
    very active user's sessions are never counted as distinct values in one task.
    """
    ev = identified(events)
    page_names = [f"n_{p.lower().replace(' ', '_')}" for p in FEATURE_PAGES]
    per_session = ev.groupBy("userId", "sessionId").agg(
        F.max(F.col("page").isin(*CHURN_PAGES).cast("int")).alias("label"),
        F.count_if(~F.col("page").isin(*LEAKING_PAGES)).alias("n_events"),
        F.coalesce(F.sum(F.when(F.col("page") == "NextSong", F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.count_if(F.col("level") == "paid").alias("__paid"),
        F.count("level").alias("__rows"),
        F.min("ts").alias("__first"),
        F.max("ts").alias("__last"),
        F.min("registration").alias("__registered"),
        *[F.count_if(F.col("page") == p).alias(n) for p, n in zip(FEATURE_PAGES, page_names)],
    )
    per_user = per_session.groupBy("userId").agg(
        F.max("label").alias("label"),
        F.sum("n_events").alias("n_events"),
        F.count("sessionId").alias("n_sessions"),
        F.sum("listen_seconds").alias("listen_seconds"),
        F.try_divide(F.sum("__paid"), F.sum("__rows")).alias("paid_share"),
        ((F.max("__last") - F.min("__first")) / F.lit(86_400_000.0)).alias("active_days"),
        ((F.max("__last") - F.min("__registered")) / F.lit(86_400_000.0)).alias("tenure_days"),
        *[F.sum(n).alias(n) for n in page_names],
    )
    rates = [(F.col(c) / F.greatest(F.col("n_events"), F.lit(1))).alias(f"{c}_rate") for c in page_names]
    per_session_rate = (F.col("n_events") / F.greatest("n_sessions", F.lit(1))).alias("events_per_session")
    return per_user.select("*", *rates, per_session_rate).fillna(0.0)


def _fit_churn(features: DataFrame) -> Column:
    """Fit on ``features`` and return the churn probability as a column expression."""
    inputs = [c for c in features.columns if c not in ("userId", "label")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.5, maxIter=100),
    ])
    fitted = pipeline.fit(features)
    scaler, logistic = fitted.stages[1], fitted.stages[2]
    # Scoring is the fitted linear function written as column arithmetic, so it
    # runs in generated code and ships only a few numbers to the executors.
    weights = [
        (c, float(w) / float(s)) for c, w, s in zip(inputs, logistic.coefficients.toArray(), scaler.std.toArray())
        if float(s) > 0
    ]
    margin = F.lit(float(logistic.intercept))
    for c, w in weights:
        margin = margin + F.col(c).cast("double") * F.lit(w)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


#: Pairs of films that one task counts, about.
PAIRS_PER_TASK = 1_000_000


def _narrow(films: Column) -> list[Column]:
    """The ids and fans of an array of films, as arrays of their low and high parts.

    High parts are mostly alike, so the arrays compress to less than half the size.
    """
    return [
        F.transform(films, lambda f: (f.movieId.bitwiseAND(0xFFFF) - 0x8000).cast("smallint")).alias("id_low"),
        F.transform(films, lambda f: (F.shiftright(f.movieId, 16).bitwiseAND(0xFF) - 0x80).cast("tinyint")).alias("id_middle"),
        F.transform(films, lambda f: F.shiftright(f.movieId, 24)).alias("id_high"),
        F.transform(films, lambda f: (f.fans.bitwiseAND(0xFF) - 0x80).cast("tinyint")).alias("fans_low"),
        F.transform(films, lambda f: F.shiftright(f.fans, 8)).alias("fans_high"),
    ]


NARROW = ["id_low", "id_middle", "id_high", "fans_low", "fans_high"]


def _widened() -> list[Column]:
    """The film ids and fans that ``_narrow`` took apart."""
    low, middle, high, fans_low, fans_high = (F.col(c).cast("bigint") for c in NARROW)
    return [
        F.shiftleft(high, 24).bitwiseOR(F.shiftleft(middle + 0x80, 16)).bitwiseOR(low + 0x8000).alias("other_movie_id"),
        (fans_high * 0x100 + (fans_low + 0x80)).alias("fans_there"),
    ]


def films_liked_together(ratings: DataFrame, min_rating: float = 4, k: int = 10) -> DataFrame:
    """For each film, the ``k`` films whose admirers overlap most with its own.

    Similarity is the number of users who like both over those who like at
    least one. Each liked film is sent the list of films that its admirer
    likes, with their numbers of admirers. Pairs are only formed where the film
    is, so they are counted and ranked without being exchanged. The lists are
    sorted and sent in narrow columns, from as many tasks as their size asks for.
    """
    likes = ratings.filter(F.col("rating") >= min_rating).select("userId", F.col("movieId").cast("bigint").alias("movieId")).distinct()
    fans = likes.groupBy("movieId").agg(F.count("*").alias("fans"))
    per_user = likes.filter("userId is not null").groupBy("userId").agg(F.count("*").cast("double").alias("n"))
    tasks = int((per_user.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0) // PAIRS_PER_TASK) + 1
    liked = F.sort_array(F.collect_list(F.struct("fans", "movieId"))).alias("liked")
    by_user = likes.filter("userId is not null").join(fans, "movieId").repartition(tasks // 4 + 1, "userId")
    lists = by_user.groupBy("userId").agg(liked).select("liked", *_narrow(F.col("liked")))
    sent = lists.select(F.explode("liked").alias("film"), *NARROW)
    at_film = sent.select(F.col("film.movieId").alias("movie_id"), F.col("film.fans").alias("fans_here"), *NARROW).repartition(tasks, "movie_id")
    pairs = at_film.select("movie_id", "fans_here", F.inline(F.arrays_zip(*NARROW)).alias(*NARROW)).select("movie_id", "fans_here", *_widened())
    counted = pairs.filter("movie_id <> other_movie_id").groupBy("movie_id", "fans_here", "other_movie_id", "fans_there").agg(F.count("*").alias("common"))
    similarity = (F.col("common") / (F.col("fans_here") + F.col("fans_there") - F.col("common"))).alias("similarity")
    best = top_k_per_group(counted.select("movie_id", "other_movie_id", "common", similarity), ["movie_id"], [F.desc("similarity"), F.asc("other_movie_id")], k)
    return best.select("movie_id", "rank", "other_movie_id", "common", "similarity")


def films_liked_together_report(spark: SparkSession, root: str, min_rating: float = 4) -> DataFrame:
    return films_liked_together(RawTables(spark, root).read("ml_ratings"), min_rating)


def user_film_recommendations(ratings: DataFrame, min_rating: float = 4, k: int = 10) -> DataFrame:
    """For each user, the ``k`` unrated films that are liked most together with the films they like.

    A film's score is the sum of its similarities to the liked films that it is
    listed for. Sums are decimal, so that reruns agree to the last place. Each
    user is sent the whole lists of the liked films and the films they rated, so
    that scores are summed, sifted and ranked in one place.
    """
    rated = ratings.filter(F.col("userId").isNotNull()).select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating")
    likes = rated.filter(F.col("rating") >= min_rating).select("user_id", "movie_id").distinct()
    together = films_liked_together(ratings, min_rating).groupBy("movie_id").agg(F.collect_list(F.struct("other_movie_id", "similarity")).alias("listed"))
    tasks = ratings.count() * k // PAIRS_PER_TASK + 1
    sent = likes.join(together, "movie_id").select("user_id", F.col("listed.other_movie_id").alias("others"), F.col("listed.similarity").alias("similarities"))
    listed = sent.repartition(tasks, "user_id").select("user_id", F.inline(F.arrays_zip("others", "similarities")).alias("movie_id", "similarity"))
    seen = rated.select("user_id", "movie_id").repartition(tasks, "user_id").withColumn("similarity", F.lit(None).cast("double"))
    score = F.round(F.sum(F.col("similarity").cast("decimal(20,18)")), 9).cast("double").alias("score")
    scored = listed.unionByName(seen).groupBy("user_id", "movie_id").agg(score, F.bool_or(F.col("similarity").isNull()).alias("seen"))
    best = top_k_per_group(scored.filter("not seen").drop("seen"), ["user_id"], [F.desc("score"), F.asc("movie_id")], k)
    return best.select("user_id", "rank", "movie_id", "score")


def user_film_recommendations_report(spark: SparkSession, root: str, min_rating: float = 4, count: int = 10) -> DataFrame:
    return user_film_recommendations(RawTables(spark, root).read("ml_ratings"), min_rating, count)


GRADES = (1, 2, 3, 4, 5)


def quality_grades(ratings: DataFrame, links: DataFrame, records: DataFrame) -> DataFrame:
    """A text per linked film with the middle grade that its raters gave it, as labels for an ordinal classifier.

    Ratings are rounded up to whole grades; each rater's latest one on the
    scale counts. With an even number of raters the lower middle grade is taken.
    """
    texts = records.filter(F.col("overview").isNotNull()).groupBy(F.col("id").alias("tmdbId")).agg(F.max("overview").alias("text"))
    grade = F.ceil("rating").cast("int")
    used = ratings.select("userId", "movieId", F.struct("timestamp", grade.alias("grade")).alias("last")).filter(F.col("last.grade").isin(*GRADES))
    latest = used.groupBy("movieId", "userId").agg(F.max("last").alias("last"))
    raters = F.count("*")
    middle = F.coalesce(*[F.when(2 * F.count_if(F.col("last.grade") <= g) >= raters, g) for g in GRADES])
    graded = latest.groupBy("movieId").agg(middle.cast("int").alias("grade"), raters.alias("raters"))
    return graded.join(links.select("movieId", "tmdbId"), "movieId").join(texts, "tmdbId").select(F.col("movieId").alias("doc_id"), "text", "grade", "raters")


def quality_grades_table(spark: SparkSession, root: str) -> DataFrame:
    z = RawTables(spark, root)
    return quality_grades(z.read("ml_ratings"), z.read("links"), z.read("tmdb"))


def _stored_features(events: DataFrame) -> DataFrame:
    """Features of every user, computed once: scaling, fitting and scoring read the stored rows."""
    checkpoint_root(events.sparkSession)
    return user_activity_features(events).withColumn("label", F.col("label").cast("double")).checkpoint()


def churn_scores(events: DataFrame) -> DataFrame:
    """Fit a logistic regression on every identified user and score them all.

    Returns user_id, churned (whether the user has cancelled) and churn_risk,
    the model's probability of cancelling given the activity features.
    """
    features = _stored_features(events)
    risk = _fit_churn(features)
    return features.select(
        F.col("userId").alias("user_id"), (F.col("label") > 0).alias("churned"), risk.alias("churn_risk")
    )


def held_out_users(features: DataFrame, folds: int = 5) -> Column:
    """Deterministic user split: one fold in ``folds`` is held out."""
    return F.pmod(F.xxhash64("userId"), F.lit(folds)) == 0


def churn_holdout_auc(events: DataFrame, folds: int = 5) -> float | None:
    """Area under the ROC curve of churn risk on held-out users, the model fitted on the rest.

    The Mann-Whitney form: every churned user scores the number of stayers
    with a lower risk plus half of those with an equal risk. Users are first
    counted per distinct risk, and the stayers below each risk come from a
    distributed running total, so no step sorts all users in one task.
    One number returns to the driver; None when one class is missing.
    """
    features = _stored_features(events)
    risk = _fit_churn(features.filter(~held_out_users(features, folds)))
    scored = features.filter(held_out_users(features, folds)).select("label", risk.alias("risk"))
    per_risk = scored.groupBy("risk").agg(
        F.sum("label").alias("pos"), F.sum(F.lit(1.0) - F.col("label")).alias("neg")
    )
    cumulative = running_total(per_risk, ["risk"], F.col("neg"), "neg_upto")
    stats = cumulative.agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") / 2)).alias("u"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    ).first()
    n_pos, n_neg = float(stats.n_pos or 0), float(stats.n_neg or 0)
    if n_pos == 0 or n_neg == 0:
        return None
    return float(stats.u) / (n_pos * n_neg)


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


def rating_prediction(spark: SparkSession, root: str) -> DataFrame:
    return rating_predictions(RawTables(spark, root).read("ml_ratings"))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return churn_scores(RawTables(spark, root).read("log_events"))
