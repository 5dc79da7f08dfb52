"""kNN jobs on the transaction feed: the flagship evaluation and its variants.

All of them start from the same prepared data (valid rows, z-scores, the
repeatable split at p = 0.7 with seed 42) and use the distributed exact
kNN join of ``cardknn.operators.knn``. Where several k are compared, one
search with the largest k feeds every candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardknn.functions.dates import day_utc
from cardknn.operators import knn
from cardknn.operators.linear import linear_scores
from cardknn.operators.metrics import confusion_counts, evaluate, evaluate_each, ratios, tag_outcomes
from cardknn.operators.outliers import outlier_scores
from cardknn.operators.scaler import fit_scaler, scaler_params, standardize
from cardknn.operators.splits import folds
from cardknn.operators.transactions import assemble, scorable_transactions
from cardknn.plans.feed import apply_stored_scaler
from cardknn.plans.pipeline import knn_command, knn_predictions as predict_test, sample_command, scale_command, train_test
from cardknn.plans.splitting import scale_and_sample, store_split, train_fitted_split
from cardknn.schemas import FEATURES_29
from cardknn.session import job_dir
from cardknn.sources.reports import read_report_text
from cardknn.sources.storage import store
from cardknn.sources.tables import read_card_txns

WIDTH = len(FEATURES_29)
K = 3
SWEEP_KS = list(range(1, 16))
TUNE_KS = list(range(1, 16, 2))


def fraud_knn_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: scale, split, classify by 3-NN and score, storing each stage."""
    out = job_dir(spark, "fraud_knn_evaluation")
    split = scale_and_sample(spark, data_dir, out)
    return knn_command(split, out, k=K)


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship's stored report: Accuracy, Precision, Recall, F-measure.

    The rows are parsed back from the stored ``Name: value`` text lines, so
    they show what the report file says.
    """
    out = job_dir(spark, "metrics_report")
    split = scale_and_sample(spark, data_dir, out)
    knn_command(split, out, k=K)
    return read_report_text(spark, f"{out}/report")


def _split(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return scale_and_sample(spark, data_dir, job_dir(spark, job))


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 nearest training rows of every test row, ranked."""
    train, test = train_test(_split(spark, data_dir, "knn_neighbors"))
    return knn.knn_join(test, train, K, WIDTH, id_col="txn_id")


def neighbor_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per test row and neighbour label among its 3 nearest."""
    train, test = train_test(_split(spark, data_dir, "neighbor_votes"))
    neighbors = knn.knn_join(test, train, K, WIDTH, id_col="txn_id")
    return knn.neighbor_votes(neighbors, ["txn_id"])


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the 3 nearest training rows for every test row."""
    train, test = train_test(_split(spark, data_dir, "knn_predictions"))
    return predict_test(train, test, K, WIDTH)


def outcome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out prediction tagged TP, FP, FN or TN (fraud positive)."""
    train, test = train_test(_split(spark, data_dir, "outcome_tags"))
    return tag_outcomes(predict_test(train, test, K, WIDTH))


def knn_metrics_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship evaluation broken down by the merchant of each test row.

    The merchant rides along with the test rows through the search, so no
    join back to the feed is needed; the per-merchant counts are one
    aggregate with a partial step, which absorbs even a merchant holding a
    large share of all rows.
    """
    out = job_dir(spark, "knn_metrics_by_merchant")
    feed = read_card_txns(spark, data_dir)
    scaled = scale_command(feed, out, extra=["merchant_id"]).scaled
    split = sample_command(scaled, out)
    train, test = train_test(split)
    predictions = predict_test(train, test, K, WIDTH, carry=["merchant_id"])
    per = evaluate(predictions, by=["merchant_id"])
    return per.select(
        "merchant_id",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
    )


def knn_evaluate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship evaluation per UTC event day of the test rows.

    Shows whether detection drifts across the window. The event day rides
    along with the test rows through the search, like the merchant.
    """
    out = job_dir(spark, "knn_evaluate_by_day")
    feed = read_card_txns(spark, data_dir).withColumn("day", day_utc("ts"))
    scaled = scale_command(feed, out, extra=["day"]).scaled
    train, test = train_test(sample_command(scaled, out))
    predictions = predict_test(train, test, K, WIDTH, carry=["day"])
    return evaluate(predictions, by=["day"])


def fraud_knn_evaluation_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with the scaler fitted on the training rows only."""
    out = job_dir(spark, "fraud_knn_evaluation_train_fit")
    split = store_split(train_fitted_split(spark, data_dir, out), out)
    return knn_command(split, out, k=K)


def knn_distance_weighted_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with closer neighbours counting more, and how well its fraud shares are calibrated."""
    train, test = train_test(_split(spark, data_dir, "knn_distance_weighted_vote"))
    neighbors = knn.knn_join(test, train, K, WIDTH, id_col="txn_id", carry=["label"])
    voted = knn.weighted_vote(neighbors, ["txn_id", "label"])
    error = F.col("positive_share") - F.col("label")
    counts = voted.agg(*confusion_counts(), F.avg(error * error).alias("brier_score"))
    return counts.select("tp", "fp", "fn", "tn", *ratios(), "brier_score")


def _candidates(spark: SparkSession, ks: list[int]) -> DataFrame:
    return spark.createDataFrame([(k,) for k in ks], "k int")


def knn_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics for k = 1..15 from one 15-NN search on the flagship split."""
    train, test = train_test(_split(spark, data_dir, "knn_k_sweep"))
    neighbors = knn.knn_join(test, train, max(SWEEP_KS), WIDTH, id_col="txn_id", carry=["label"])
    predictions = knn.predict_for_each_k(neighbors, ["txn_id", "label"], SWEEP_KS)
    return evaluate_each(_candidates(spark, SWEEP_KS), predictions, by=["k"])


def _kept_scaled(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    out = job_dir(spark, job)
    scaled = scale_command(read_card_txns(spark, data_dir), out).scaled
    return scaled.where(F.col("label").isin(0, 1))


def leave_one_out_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept row classified by its 3 nearest other rows."""
    kept = _kept_scaled(spark, data_dir, "leave_one_out_knn")
    neighbors = knn.knn_join(kept, kept, K, WIDTH, id_col="txn_id", carry=["label"], exclude_col="txn_id")
    return evaluate(knn.predict(neighbors, ["txn_id", "label"]))


def cross_validated_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold 3-NN: each fold classified from the other four."""
    kept = folds(_kept_scaled(spark, data_dir, "cross_validated_knn"))
    neighbors = knn.knn_join(kept, kept, K, WIDTH, id_col="txn_id", carry=["label", "fold"], exclude_col="fold")
    predictions = knn.predict(neighbors, ["txn_id", "label", "fold"])
    return evaluate(predictions, by=["fold"])


def tuned_knn_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose k by 5-fold CV on the training rows, then score the test rows.

    One 15-NN search serves both steps: training rows (folds 0-4) search
    the training rows of other folds, and test rows (fold -1, so nothing is
    excluded) search all training rows. The predictions of every odd k are
    stored once; the cross-validated F-measure picks k (ties to the smaller)
    and the test rows are scored at that k.
    """
    out = job_dir(spark, "tuned_knn_evaluation")
    train, test = train_test(scale_and_sample(spark, data_dir, out))
    train_f = folds(train, scale=0.7)
    queries = train_f.unionByName(test.withColumn("fold", F.lit(-1)))
    neighbors = knn.knn_join(
        queries, train_f, max(TUNE_KS), WIDTH, id_col="txn_id", carry=["label", "fold"], exclude_col="fold"
    )
    predictions = store(
        knn.predict_for_each_k(neighbors, ["txn_id", "label", "fold"], TUNE_KS), f"{out}/predictions"
    )
    cv = evaluate_each(_candidates(spark, TUNE_KS), predictions.where(F.col("fold") >= 0), by=["k"])
    best = cv.select("k", F.col("f_measure").alias("cv_f_measure")).orderBy(
        F.col("cv_f_measure").desc_nulls_last(), F.col("k")
    ).limit(1)
    scored = evaluate_each(best, predictions.where(F.col("fold") < 0), by=["k"])
    return scored.select(
        "k", "cv_f_measure", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f_measure",
    )


def _reviewed_and_unreviewed(spark: SparkSession, data_dir: str, job: str):
    """Reviewed rows (labels 0, 1) and unreviewed rows, both scaled by the former.

    The de-duplicated usable rows are stored in the job folder: both sides
    and the kNN join's counts read them instead of repeating the feed's
    de-duplication.
    """
    out = job_dir(spark, job)
    feed = read_card_txns(spark, data_dir)
    # One de-duplication of the rows with usable features serves both sides.
    usable = store(assemble(scorable_transactions(feed), FEATURES_29), f"{out}/usable")
    train = usable.where(F.col("label").isin(0, 1))
    params = scaler_params(fit_scaler(train, "features", WIDTH, names=FEATURES_29))
    todo = usable.where(F.col("label").isNull())
    return (
        standardize(train, "features", params, keep=["txn_id", "label"]),
        standardize(todo, "features", params, keep=["txn_id"]),
    )


def score_unlabelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-NN fraud votes and prediction for every unreviewed transaction."""
    train, todo = _reviewed_and_unreviewed(spark, data_dir, "score_unlabelled_transactions")
    neighbors = knn.knn_join(todo, train, K, WIDTH, id_col="txn_id")
    return knn.vote_summary(neighbors, "txn_id")


def nearest_fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest known fraud of every unreviewed transaction."""
    train, todo = _reviewed_and_unreviewed(spark, data_dir, "nearest_fraud_distance")
    frauds = train.where(F.col("label") == 1)
    nearest = knn.knn_join(todo, frauds, 1, WIDTH, id_col="txn_id")
    return nearest.select("txn_id", F.col("neighbor_id").alias("fraud_txn_id"), "distance")


__all__ = [
    "fraud_knn_evaluation",
    "metrics_report",
    "knn_neighbors",
    "neighbor_votes",
    "knn_predictions",
    "outcome_tags",
    "knn_metrics_by_merchant",
    "fraud_knn_evaluation_train_fit",
    "knn_distance_weighted_vote",
    "knn_k_sweep",
    "leave_one_out_knn",
    "cross_validated_knn",
    "tuned_knn_evaluation",
    "score_unlabelled_transactions",
    "nearest_fraud_distance",
]


def linear_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every test row by a linear model, a rival to kNN that stays cheap."""
    out = job_dir(spark, "linear_fraud_scores")
    train, test = train_test(scale_and_sample(spark, data_dir, out))
    return linear_scores(train, test, FEATURES_29, out)


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How isolated every transaction with usable features is, whatever its label."""
    out = job_dir(spark, "unusual_transactions")
    scaled = store(apply_stored_scaler(spark, data_dir), f"{out}/scaled")
    return outlier_scores(scaled, WIDTH, out)
