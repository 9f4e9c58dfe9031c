"""Parameter search for boosted trees, refits at the best parameters, and the
per-target search-and-score job.

A search samples every trial's parameters up front from a seeded generator,
so the same seed always gives the same trials whatever finishes in time.
Each trial is a set of distributed MLlib fits on folds that are fixed and
materialized once; trials and folds run concurrently from a driver thread
pool, and the whole search stops at a wall-clock budget (fits still running
then are cancelled through their Spark job tags). Only fold errors and fitted
models come back to the driver.

MLlib's boosted trees have no L1 or L2 leaf penalty: those dimensions are
sampled and reported, and the tuning log lists them as unsupported.
"""

from __future__ import annotations

import logging
import math
import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import TARGETS
from ..functions.columns import is_finite
from ..operators import learners as L
from ..operators.clean import StandardScale
from ..session import materialize, run_stamp, scratch_path
from ..sources import sinks
from .descriptor_models import _prepare
from .evaluation import assign_folds
from .models import _mean_or_zero, _wide_result, labelled, rmse_of, string_tables

log = logging.getLogger(__name__)

# Search space of the single-target search: (name, kind, low, high).
BOOST_SPACE = [
    ("max_depth", "int", 3, 10),
    ("n_trees", "int", 100, 2000),
    ("learning_rate", "log", 0.01, 0.3),
    ("subsample", "uniform", 0.6, 1.0),
    ("colsample", "uniform", 0.6, 1.0),
    ("l1", "log", 1e-8, 10.0),
    ("l2", "log", 1e-8, 10.0),
    ("min_split_gain", "log", 1e-8, 1.0),
]

# Search space of the per-target search.
PER_TARGET_SPACE = [
    ("max_depth", "int", 3, 15),
    ("n_trees", "int", 50, 500),
    ("learning_rate", "log", 0.01, 0.3),
    ("subsample", "uniform", 0.5, 1.0),
    ("colsample", "uniform", 0.5, 1.0),
    ("min_rows_per_leaf", "int", 5, 100),
    ("min_child_weight", "log", 0.001, 10.0),
]

# Parameters used when no per-target trial succeeds.
PER_TARGET_DEFAULTS = {"max_depth": 6, "n_trees": 100, "learning_rate": 0.1, "subsample": 0.8,
                       "colsample": 0.8, "min_rows_per_leaf": 20, "min_child_weight": 1.0}

TRIAL_SCHEMA = ("trial int, max_depth int, n_trees int, learning_rate double, subsample double, "
                "colsample double, l1 double, l2 double, min_split_gain double, mean_rmse double, "
                "status string")


def sample_trials(space: list[tuple], n: int, seed: int) -> list[dict]:
    """``n`` parameter sets drawn in a fixed order from a seeded generator."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        p = {}
        for name, kind, lo, hi in space:
            if kind == "int":
                p[name] = int(rng.integers(lo, hi + 1))
            elif kind == "log":
                p[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            else:
                p[name] = float(rng.uniform(lo, hi))
        out.append(p)
    return out


def to_boost(p: dict, seed: int = 42) -> L.Boost:
    """The MLlib learner for a parameter set; leaf-size limits become minInstancesPerNode."""
    min_rows = max(int(p.get("min_rows_per_leaf", 1)), int(math.ceil(p.get("min_child_weight", 1.0))))
    return L.Boost(n_trees=p["n_trees"], depth=p["max_depth"], rate=p["learning_rate"],
                   subsample=p["subsample"], colsample=p["colsample"], min_rows=min_rows,
                   min_gain=p.get("min_split_gain", 0.0), l1=p.get("l1"), l2=p.get("l2"), seed=seed)


def search(spark: SparkSession, folded: DataFrame, feats: list[str], space: list[tuple], k: int,
           n_trials: int, budget_s: float, seed: int, workers: int = 8):
    """Run a seeded search on folded rows (``label``, ``fold``, features).

    Returns (trial rows, {trial: {fold: model}} of the best trial, trial notes).
    A trial's score is its mean fold RMSE; it fails if any fold fails.
    """
    trials = sample_trials(space, n_trials, seed)
    deadline = time.time() + budget_s

    def fold_fit(t, f):
        model = L.fit(folded.where(F.col("fold") != f), feats, to_boost(trials[t]))
        return model, rmse_of(L.predict(model, folded.where(F.col("fold") == f)))

    tasks = {(t, f): (lambda t=t, f=f: fold_fit(t, f)) for t in range(n_trials) for f in range(k)}
    res = L.run_until(spark, tasks, deadline, workers)
    rows, notes, best, best_models = [], {}, None, None
    for t, p in enumerate(trials):
        parts = [res[(t, f)] for f in range(k)]
        if all(s == "skipped" for s, _, _ in parts):
            continue
        errs = [e for _, _, e in parts if e]
        ok = all(s == "ok" for s, _, _ in parts) and all(
            v[1] is not None and math.isfinite(v[1]) for _, v, _ in parts)
        mean = sum(v[1] for _, v, _ in parts) / k if ok else None
        if not ok:
            notes[t] = sorted({s for s, _, _ in parts if s != "ok"}) + errs[:1]
        elif best is None or mean < best[1]:
            best, best_models = (t, mean), {f: parts[f][1][0] for f in range(k)}
        rows.append((t, p, mean, "ok" if ok else "failed",
                     [parts[f][1][1] if ok else None for f in range(k)]))
    return rows, best, best_models, notes


def _trial_frame(spark, rows) -> DataFrame:
    return spark.createDataFrame(
        [(t, p["max_depth"], p["n_trees"], p["learning_rate"], p["subsample"], p["colsample"],
          p.get("l1"), p.get("l2"), p.get("min_split_gain"), m, s) for t, p, m, s, _ in rows]
        or [], TRIAL_SCHEMA)


def fold_mean_predictions(models: dict, folded: DataFrame, test: DataFrame) -> tuple:
    """Fold RMSE, out-of-fold predictions and the mean of the fold models' scoring predictions."""
    k = len(models)
    fold_rmse, oof, scored = [], None, None
    for f, m in sorted(models.items()):
        held = L.predict(m, folded.where(F.col("fold") == f))
        fold_rmse.append((f, rmse_of(held)))
        part = held.select("id", "fold", F.col("prediction").alias("oof"))
        oof = part if oof is None else oof.unionByName(part)
        s = L.predict(m, test).select("id", F.col("prediction"))
        scored = s if scored is None else scored.unionByName(s)
    avg = scored.groupBy("id").agg((F.sum("prediction") / k).alias("prediction"))
    return fold_rmse, oof, avg


def _density_search(spark, data_dir, n_trials, budget_s, seed, k=5):
    train, test, kept, _, _ = _prepare(spark, data_dir, "comprehensive", True,
                                       ("constant", "correlated", "kbest"))
    rows = labelled(train, "Density").select("id", "label", *kept)
    folded = materialize(assign_folds(rows, k, 42), "search_folds")
    trials, best, models, notes = search(spark, folded, kept, BOOST_SPACE, k, n_trials, budget_s, seed)
    out_dir = scratch_path(spark, "parameter_search")
    trial_df = _trial_frame(spark, trials)
    trial_df.write.parquet(f"{out_dir}/trials")
    if models is None:
        params = {"max_depth": 6, "n_trees": 200, "learning_rate": 0.1, "subsample": 0.8, "colsample": 0.8}
        models = L.run_parallel({f: (lambda f=f: L.fit(folded.where(F.col("fold") != f), kept,
                                                       to_boost(params))) for f in range(k)})
    else:
        params = dict(sample_trials(BOOST_SPACE, n_trials, seed)[best[0]])
    # The best trial's fold models are the refit: the same learner, seed and
    # folds give the same models, so they are kept instead of fitted again.
    fold_rmse, oof, avg = fold_mean_predictions(models, folded, test)
    oof.write.parquet(f"{out_dir}/oof")
    spark.createDataFrame(fold_rmse, "fold int, rmse double").write.parquet(f"{out_dir}/fold_rmse")
    avg = avg.select("id", F.when(is_finite("prediction"), F.col("prediction")).alias("prediction"))
    avg.write.parquet(f"{out_dir}/predictions")
    scores = [r for _, r in fold_rmse]
    mean = sum(scores) / len(scores)
    sinks.write_log(spark, {
        "timestamp": run_stamp(), "target": "Density", "seed": seed, "n_trials": n_trials,
        "budget_seconds": budget_s, "trials_run": len(trials),
        "best_trial": None if best is None else best[0], "best_params": params,
        "unsupported": to_boost(params).unsupported() if "l1" in params else [],
        "cv_scores": scores, "cv_mean": mean,
        "cv_std": (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5,
        "failed_trials": {str(t): n for t, n in notes.items()}}, "tuning_log", f"{out_dir}/log")
    return trial_df, spark.read.parquet(f"{out_dir}/predictions"), out_dir


def parameter_search(spark: SparkSession, data_dir: str, n_trials: int = 100,
                     budget_s: float = 300.0, seed: int = 42) -> DataFrame:
    """Seeded search over boosting parameters for Density, one row per trial run.

    Writes the trials table, a tuning log (best parameters, fold scores, mean
    and population deviation) and the fold-mean scoring predictions at the
    best parameters.
    """
    return _density_search(spark, data_dir, n_trials, budget_s, seed)[0]


def tuned_retrain(spark: SparkSession, data_dir: str, n_trials: int = 100,
                  budget_s: float = 300.0, seed: int = 42) -> DataFrame:
    """Mean of the five fold models' Density predictions at the searched best
    parameters, one row per scoring row; fold RMSE and out-of-fold
    predictions are written beside it."""
    return _density_search(spark, data_dir, n_trials, budget_s, seed)[1]


def per_target_search(spark: SparkSession, data_dir: str, n_trials: int = 50,
                      budget_s: float = 300.0, min_labels: int = 20, k: int = 3,
                      seed: int = 42) -> DataFrame:
    """Per target: search, refit at the best (or default) parameters on all
    labels and score; the label mean for targets with fewer than
    ``min_labels`` labels. Targets are searched side by side, each within its
    own budget. Every prediction is finite."""
    train, test, feats = string_tables(spark, data_dir, "search")
    scale = StandardScale.fit(train, feats)
    train = materialize(scale.transform(train).fillna(0.0, subset=feats), "per_target_train")
    test = scale.transform(test).fillna(0.0, subset=feats)
    consts, folded = {}, {}
    for t in TARGETS:
        rows = labelled(train, t)
        n = rows.count()
        consts[t] = _mean_or_zero(rows)
        if n >= min_labels:
            folded[t] = materialize(assign_folds(rows.select("id", "label", *feats), k, 42), f"pts_{t}")

    def one(t):
        trials, best, _, _ = search(spark, folded[t], feats, PER_TARGET_SPACE, k, n_trials, budget_s,
                                    seed + TARGETS.index(t), workers=4)
        params = (sample_trials(PER_TARGET_SPACE, n_trials, seed + TARGETS.index(t))[best[0]]
                  if best else dict(PER_TARGET_DEFAULTS))
        model = L.fit(folded[t], feats, to_boost(params))
        return params, (best[1] if best else None), len(trials), model

    res = L.run_parallel({t: (lambda t=t: one(t)) for t in folded}, workers=len(TARGETS))
    report, preds = [], {}
    for t, (params, score, n_run, model) in res.items():
        report.append((t, score, n_run, "searched" if score is not None else "defaults",
                       *[float(params[n]) for n, _, _, _ in PER_TARGET_SPACE]))
        p = L.predict(model, test)
        preds[t] = p.withColumn("prediction", F.when(is_finite("prediction"), F.col("prediction"))
                                .otherwise(F.lit(consts[t])))
    schema = ("target string, best_cv_rmse double, trials_run int, source string, "
              + ", ".join(f"{n} double" for n, _, _, _ in PER_TARGET_SPACE))
    spark.createDataFrame(report or [], schema).write.parquet(scratch_path(spark, "per_target_best"))
    return _wide_result(spark, test, preds, {t: consts[t] for t in TARGETS if t not in preds},
                        "submission_per_target")
