"""Jobs that look at many rows at once: shards, source mixing, near-duplicate vectors and the pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from polyprism.llm import mixing, sharding, vectors


def test_shards_grow_by_taking_rows_only_into_the_new_one(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 7), i) for i in range(3000)] + [(None, None, 0), (5, "x", 1)],
                                 "doc_id long, text string, shard long")
    rows = sharding.shard_records(docs, [1.0, 1.0, 2.0]).toPandas()
    assert len(rows) == 3002
    moved = rows["shard"] != rows["grown_shard"]
    assert set(rows["grown_shard"][moved]) == {3} and 0.15 < moved.mean() < 0.25
    assert 0.45 < (rows["shard"] == 2).mean() < 0.55
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert rows["size"].tolist().count(16) == len([i for i in range(3000) if i % 7 == 0]) + 1
    assert sharding.shard_records(docs.where("doc_id < 0")).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_records(docs, [1.0, 0.0])


def test_every_stretch_of_the_mix_is_within_a_block_of_the_weights(spark):
    weights = [5.0, 3.0, 0.7, 1.3, 0.0021]
    slots = list(mixing.turns([4000, 2500, 560, 1100, 3], weights))
    assert all(release <= slot < deadline for _, _, release, deadline, slot in slots)
    assert len({s[-1] for s in slots}) == len(slots) == 8163
    source = np.array([s[0] for s in slots[:7500]])  # no source but the last has run out by then
    assert slots[7499][-1] == 7499
    for i, weight in enumerate(weights):
        sent = np.cumsum(source == i)
        assert np.abs(sent - np.arange(1, 7501) * weight / sum(weights)).max() < 1
    table = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 0.7), (None, 1.3)], "source string, weight double")
    docs = spark.createDataFrame([(i, None if i % 9 else "t", ["a", "b", "c", None][i % 4], i) for i in range(400)],
                                 "doc_id long, text string, source string, slot long")
    mixed = mixing.schedule(docs, table, block_rows=5)
    assert mixed.drop("mix").exceptAll(docs).isEmpty() and mixed.count() == 400
    assert mixed.where("mix.slot < mix.release or mix.slot >= mix.deadline").isEmpty()
    assert mixing.in_mixed_order(docs.where("doc_id < 0")).isEmpty()
    with pytest.raises(ValueError):
        mixing.schedule(docs, table.where("source = 'a'"))


def test_rows_of_the_mix_stay_within_a_block_of_the_weights(spark):
    """Counted in rows, not in blocks, and far into large sources."""
    docs = spark.range(60_000).selectExpr("id as doc_id", "'t' as text", "if(id % 3 = 0, 'a', 'b') as source")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.9987)], "source string, weight double")
    rows = mixing.schedule(docs, weights).groupBy("mix.slot", "source").count().orderBy("slot").toPandas()
    rows = rows[rows["slot"] < 900]
    for source, weight in (("a", 1.0), ("b", 1.9987)):
        sent = rows["count"].where(rows["source"] == source, 0).cumsum()
        share = (rows["slot"] + 1) * mixing.BLOCK_ROWS * weight / 2.9987
        assert (sent - share).abs().max() < mixing.BLOCK_ROWS


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    x = np.concatenate([centres[r.integers(0, 40, 700)] + r.normal(size=(700, 16)) * r.choice([0.05, 0.3, 0.5], (700, 1)),
                        np.repeat(centres[:1], 50, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] * 16]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*v, "x") for v in rows], "vec_id long, embedding array<double>, found string")
    got = vectors.near_vectors(table).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= vectors.COSINE
    np.fill_diagonal(near, False)
    label = np.arange(len(x))
    while True:
        least = np.minimum(label, np.where(near, label, len(x)).min(axis=1))
        if (least == label).all():
            break
        label = least
    assert got["n_links"].tolist() == near.sum(axis=1).tolist() + [0] * len(odd)
    assert got["component_id"].tolist() == label.tolist() + [1000 + i for i in range(len(odd))]
    assert (got["kept"] == (got["component_id"] == got.index)).all()
    assert vectors.near_vectors(table.where("vec_id < 0")).count() == 0


def test_near_vectors_across_lists(spark):
    """Neighbours barely close enough, over several lists: all are found with the widest margin, nearly all by default."""
    r = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(r.normal(size=(1500, 64)))
    x = np.concatenate([base, unit(base + r.normal(size=base.shape) * 0.45 / 8)])
    near = unit(x) @ unit(x).T >= vectors.COSINE
    links = near.sum() - len(x)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    total = lambda margin: vectors.near_vectors(table, margin=margin).agg({"n_links": "sum"}).head()[0]
    assert links > 1000 and total(8.0) == links
    assert 0.98 * links <= total(vectors.MARGIN) <= links


@pytest.mark.parametrize("dimensions, vary", [(384, 12), (64, 4)])
def test_near_vectors_that_vary_in_few_directions(spark, dimensions, vary):
    """Made-up embeddings within a small subspace, with neighbours of cosine 0.9 to 0.95; links count for both ends."""
    r = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(r.normal(size=(4000, vary)))
    away = r.normal(size=(1000, vary))
    away = unit(away - (away * base[:1000]).sum(1, keepdims=True) * base[:1000])
    cosine = r.uniform(0.901, 0.95, (1000, 1))
    x = np.concatenate([base, cosine * base[:1000] + np.sqrt(1 - cosine ** 2) * away])
    x = x @ np.linalg.qr(r.normal(size=(dimensions, vary)))[0].T
    near = x @ x.T >= vectors.COSINE
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, [3.0, 4.0]), (9001, [6.0, 8.1]), (9002, [4.0, -3.0])]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    found = got["n_links"].reindex(range(len(x))).to_numpy()
    assert (found <= near.sum(1)).all() and found.sum() >= 0.98 * near.sum() and found.sum() % 2 == 0
    assert got["component_id"][[9000, 9001, 9002]].tolist() == [9000, 9000, 9002]


def test_pipeline_keeps_clean_documents_once(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    out = corpus_pipeline.run(spark, tiny).toPandas()
    assert 0.3 * docs.count() < len(out) < docs.count()
    assert out["doc_id"].is_unique and out["ids"].map(len).min() > 0
    assert (out.groupby("slot")["source"].nunique(dropna=False) == 1).all()


def test_tokens_keep_the_mixed_order_when_files_are_read_in_another(spark):
    docs = spark.range(900).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 3 = 0, 'a', 'b') as source")
    mixed = corpus_pipeline.source_mixing(spark, docs, "")
    coded = corpus_pipeline.piece_encoding(spark, mixed.repartition(7), "")
    slots = dict(mixing.schedule(docs).select("doc_id", "mix.slot").collect())
    assert dict(coded.select("doc_id", "slot").collect()) == slots and len(set(slots.values())) == 15
