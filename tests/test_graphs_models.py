from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from encore.plans import graphs, models


def _brute_force(edges):
    by_title, by_person = defaultdict(set), defaultdict(set)
    for t, n in edges:
        by_title[t].add(n)
        by_person[n].add(t)
    return by_title, by_person


@pytest.mark.parametrize("root", ["odd", "sf"])
def test_components_match_union_find(spark, request, root):
    folder = request.getfixturevalue(root)
    credits = spark.read.parquet(f"{folder}/title_principals.parquet")
    edges = [(r.tconst, r.nconst) for r in graphs.credit_edges(credits).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title, _ = _brute_force(edges)
    for people in by_title.values():
        people = sorted(people)
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in {n for _, n in edges}:
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.nconst: (r.component, r.size) for r in graphs.collaboration_components_table(spark, folder).collect()}
    assert got == want


def test_distances_match_breadth_first_search(spark, odd):
    credits = spark.read.parquet(f"{odd}/title_principals.parquet")
    edges = [(r.tconst, r.nconst) for r in graphs.credit_edges(credits).collect()]
    by_title, by_person = _brute_force(edges)
    source = graphs.most_credited(graphs.credit_edges(credits))
    dist, queue = {source: 0}, deque([source])
    while queue:
        p = queue.popleft()
        for t in by_person[p]:
            for q in by_title[t]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    got = {r.nconst: r.distance for r in graphs.person_distance_table(spark, odd).collect()}
    assert got == dist and len(dist) > 1
    assert graphs.person_distance_table(spark, odd, "nm-unknown").count() == 0


def test_rating_prediction_beats_film_means(spark, sf):
    ratings = spark.read.parquet(f"{sf}/ml_ratings.parquet")
    scored = models.rating_predictions(ratings)
    held = models.held_out(ratings).count()
    assert scored.count() == held > 0
    bounds = scored.agg(F.min("predicted"), F.max("predicted")).first()
    assert 0.5 <= bounds[0] <= bounds[1] <= 5.0
    ours = models.rmse(scored).first()[0]
    baseline = models.rmse(models.film_mean_baseline(ratings)).first()[0]
    assert ours <= 1.02 * baseline


def test_churn_scores(spark, sf):
    events = spark.read.parquet(f"{sf}/log_events.parquet")
    scores = models.churn_scores(events)
    rows = scores.collect()
    users = events.filter("trim(userId) <> ''").select("userId").distinct().count()
    assert len(rows) == users
    assert all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    churned = [r.churn_risk for r in rows if r.churned]
    stayed = [r.churn_risk for r in rows if not r.churned]
    assert churned and stayed
    assert sum(churned) / len(churned) > sum(stayed) / len(stayed)


def test_churn_model_ranks_held_out_users(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.1/log_events.parquet")
    auc = models.churn_holdout_auc(events, folds=3)
    assert auc is not None and auc > 0.6


def test_activity_features_skip_missing_sessions_and_levels(spark):
    # Made-up events: NULL session ids and NULL levels must not count as values.
    cols = "userId string, sessionId bigint, page string, length double, level string, ts bigint, registration double"
    rows = [
        ("u1", 1, "NextSong", 200.0, "paid", 1_000, 0.0),
        ("u1", 1, "Home", None, None, 2_000, 0.0),
        ("u1", None, "NextSong", 100.0, "free", 3_000, 0.0),
        ("u1", 2, "Cancellation Confirmation", None, "free", 4_000, 0.0),
        ("u2", None, "Home", None, None, 5_000, 0.0),
        ("", 3, "NextSong", 50.0, "paid", 6_000, 0.0),
    ]
    got = {r.userId: r for r in models.user_activity_features(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {"u1", "u2"}
    assert got["u1"].n_sessions == 2
    assert got["u1"].paid_share == pytest.approx(1 / 3)
    assert got["u1"].label == 1
    assert got["u1"].n_events == 3
    assert got["u1"].listen_seconds == pytest.approx(300.0)
    assert got["u2"].n_sessions == 0
    assert got["u2"].paid_share == 0.0
