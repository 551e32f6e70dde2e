"""Archive, shard, URL, vector, mixing and classifier operators on small rows made up for the tests."""

import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from eventflow.llm import source_mixing
from eventflow.llm.boosted_quality import fit_trees
from eventflow.llm.queries import URL_RULES, domain_rates, quality_scores
from eventflow.llm.sharding import interleave
from eventflow.llm.url_rules import judge_urls, rules_table
from eventflow.llm.vector_dedup import near_vectors
from eventflow.llm.warc import assemble_captures, read_archive, resolve_revisits, write_archive
from tests.helpers import data_dir


def test_archive_round_trip(spark):
    big = "x\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/\r\nb", big), (2, "u", big), (3, None, big + "é"), (4, "u", "s"), (5, "u", "s"), (6, "u", None), (7, "u", big)]
    path = tempfile.mkdtemp(prefix="warc-", dir="/tmp") + "/w"
    write_archive(spark.createDataFrame(rows, "id long, u string, h string"), "id", "u", "h", "2026-01-01T00:00:00Z", path)
    got = {int(r.key): (r.kind, r.payload_bytes, r.payload_digest, r.refers_to)
           for r in resolve_revisits(assemble_captures(read_archive(spark, path))).collect()}
    data = {k: (h or "").encode() for k, _, h in rows}
    assert got == {k: ("revisit" if k in (1, 2) else "response", len(b), hashlib.sha1(b).hexdigest(), 7 if k in (1, 2) else None)
                   for k, b in data.items()}


def test_shards_hold_the_mixture(spark):
    rows = [(i, None if i % 10 == 0 else "big" if i % 3 else "small") for i in range(1003)]
    got = interleave(spark.createDataFrame(rows, "id long, source string"), "source", ["id"], 8).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == 1003 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    shares = got.fillna("none").groupby(["source", "shard"]).size().unstack()
    assert (shares.max(axis=1) - shares.min(axis=1) <= 2).all()


def test_longest_url_rule_decides(spark):
    want = {"http://example.org/es/1": ("example.org/es/", "block"), "https://M.Example.ORG/en/12?x": ("example.org/en/1", "block"),
            "http://a.org/en/2": ("org/", "allow"), "http://a.com/de/": ("com/de/", "block"), "http://a.com/it/": (None, "allow"),
            "http://org": (None, "allow"), "no scheme": (None, "allow"), "http://borg/": (None, "allow"), None: (None, "allow")}
    df = spark.createDataFrame([(u, 1) for u in want], "url string, rule int")
    got = judge_urls(df, "url", rules_table(spark, URL_RULES), "judged").collect()
    assert {r.url: (r.judged.rule, r.judged.verdict) for r in got} == want


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:30] + 0.1 * rng.standard_normal((30, 16)), base[:1].repeat(5, axis=0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = list(enumerate([*vectors.tolist(), *odd]))
    got = {r.id: (r.n_links, r.component) for r in near_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    want = {i: (int(near[i].sum()) - 1, int(np.flatnonzero(reach[i])[0])) for i in range(len(vectors))}
    assert got == want | {i: (0, i) for i in range(len(vectors), len(rows))}


def test_rates_meet_the_targets(spark):
    df = spark.range(2000).select("id", (F.col("id") % 90 + 1).alias("_tokens"), (F.rand(3) * F.rand(4)).alias("p")) \
        .select("id", "_tokens", F.array(1 - F.col("p"), F.col("p")).alias("_posterior")).cache()
    rate = source_mixing.fit_rates(df, [0.5, 0.5]).column()
    a, b, least = df.select(F.sum(rate * F.col("_tokens") * F.col("_posterior")[0]), F.sum(rate * F.col("_tokens") * F.col("_posterior")[1]), F.min(rate)).first()
    assert abs(a - b) < 0.01 * (a + b) and least >= 0


def test_rates_from_weak_posteriors(spark):
    rng, targets = np.random.default_rng(5), [0.9, 0.05, 0.05]

    def reached(spread, **options):
        rows = [(int(t), p.tolist()) for t, p in zip(rng.integers(1, 200, 3000), rng.dirichlet(spread, 3000))]
        df = spark.createDataFrame(rows, "_tokens int, _posterior array<double>").cache()
        rate = source_mixing.fit_rates(df, targets, **options).column()
        *read, least = df.select(*(F.sum(rate * F.col("_tokens") * F.col("_posterior")[k]) for k in range(3)), F.min(rate)).first()
        return np.array(read) / sum(read), least

    assert np.abs(reached([3, 1, 1])[0] - targets).max() < 1e-3
    shares, least = reached([3, 1, 1], keep_all=True)
    assert np.abs(shares - targets).max() < 1e-3 and least >= 1
    with pytest.warns(UserWarning, match="miss the target shares"):
        reached([60, 30, 30])


def test_boosted_trees_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 2))
    y = (x[:, 0] + 0.2 * np.sin(20 * x[:, 1]) + 0.1 * rng.standard_normal(3000) < 0.5).astype(float)
    trees = fit_trees(x[:2000], y[:2000], np.array([-1, 0]))
    assert ((trees.scores(x[2000:]) > 0.5) == y[2000:]).mean() > 0.85
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], axis=1)
    assert (np.diff(trees.scores(line)) <= 1e-12).all()


def test_quality_of_held_out_documents(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    got = quality_scores(spark, root).where("held_out").join(labels, "doc_id").where("quality is not null").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.9
