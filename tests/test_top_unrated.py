"""The best unrated films against all pairs of users and films."""

import random
from types import SimpleNamespace

from tessera.plans import ratings


def test_films_tied_after_rounding(spark):
    rng = random.Random(4)
    # made-up biases: 60 films that differ in the eleventh place only, and some that differ clearly
    films = {f"f{i:03d}": rng.choice([0.5, 0.5 + rng.randint(0, 60) * 1e-11, rng.randint(-3, 3) / 4]) for i in range(90)}
    users = {f"u{i}": rng.random() for i in range(25)}
    rated = [(u, f, 3.0) for i, u in enumerate(users) for f in rng.sample(sorted(films), [1, 5, 30, 85, 90][i % 5])]
    model = SimpleNamespace(mu=3.1, items=spark.createDataFrame(list(films.items()), "movie string, b_i double"),
                            users=spark.createDataFrame(list(users.items()), "user_id string, b_u double"))
    got = {}
    for r in ratings.top_unrated(spark.createDataFrame(rated, "user_id string, movie string, rating double"), model).collect():
        got.setdefault(r["user_id"], {})[r["rank"]] = r["movie"]
    seen = {(u, f) for u, f, _ in rated}
    for u, b in users.items():
        best = sorted((-round(3.1 + b + x, 9), f) for f, x in films.items() if (u, f) not in seen)[:10]
        assert got.get(u, {}) == {i + 1: f for i, (_, f) in enumerate(best)}
