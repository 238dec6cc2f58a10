"""Proposal scoring models: feature blocks, MLlib classifiers, period-held-out stacking.

Feature blocks are per-proposal DataFrames keyed by ``proposal_id``; they are
joined once into a wide table and checkpointed to the shared checkpoint
folder, so that the several fits of a job re-read it instead of re-running
the windows and joins behind it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import encode, history, models
from quarry.operators import proposals as prop
from quarry.operators.metrics import roc_auc
from quarry.functions.text import essay_tokens
from quarry.operators import text as text_ops
from quarry.plans.propensity import HISTORY_CATEGORIES, categories_and_outcomes, labeled_proposals
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import Tables

CUT = "2014-01-01"
PRICE = ["total_price_excluding_optional_support", "total_price_including_optional_support",
         "students_reached", "fulfillment_labor_materials"]

# Teachers and schools with more proposals than this have a code of their own.
FREQUENT = 10
CODES = ["teacher_freq_code", "school_freq_code"]


def _join_blocks(base: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, b: acc.join(b, "proposal_id", "left"), blocks, base)


def feature_blocks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Per-proposal feature blocks, each keyed by ``proposal_id``."""
    t = Tables(spark, data_dir)
    p = t.proposals
    labeled = prop.with_label(p, t.proposal_outcomes)
    flags = p.select("proposal_id", *[F.coalesce(prop.flag_to_bool(c).cast("double"), F.lit(0.0))
                                      .alias(c) for c in prop.PROPOSAL_FLAGS])
    ordinal = encode.ordinal_map(p, {"poverty_code": ("poverty_level", prop.POVERTY_LEVELS),
                                     "grade_code": ("grade_level", prop.GRADE_LEVELS)}) \
        .select("proposal_id", "poverty_code", "grade_code")
    dates = prop.posting_date_parts(p)
    freq_t = encode.frequency_index(p.select("proposal_id", "teacher_acctid"), "teacher_acctid", FREQUENT,
                                    out="teacher_freq_code").drop("teacher_acctid")
    freq_s = encode.frequency_index(p.select("proposal_id", "schoolid"), "schoolid", FREQUENT,
                                    out="school_freq_code").drop("schoolid")
    rollup = prop.child_rollup(p, t.proposal_resources)
    lengths = prop.text_lengths(p, t.proposal_essays)
    lengths = lengths.withColumns({f"log_{c}": F.log1p(F.col(c)) for c in lengths.columns
                                   if c != "proposal_id"})
    price = p.select("proposal_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PRICE])
    price = price.withColumn("log_price", F.log1p(F.greatest(
        F.lit(0.0), F.col("total_price_excluding_optional_support"))))
    hist = []
    for c in ("teacher_acctid", "schoolid"):
        rows = labeled.select("proposal_id", "date_posted", c, "label")
        r = history.expanding_target_rate(rows, c, "date_posted", "label",
                                          f"{c}_rate", f"{c}_cnt")
        hist.append(r.select("proposal_id", f"{c}_rate", f"{c}_cnt"))
    act = history.activity_cumulative(p.select("proposal_id", "date_posted", "teacher_acctid"),
                                      "teacher_acctid", "date_posted", "teacher_so_far")
    trail = history.activity_trailing_days(p.select("proposal_id", "date_posted", "schoolid"),
                                           "schoolid", "date_posted", prefix="school_n_")
    activity = act.select("proposal_id", "teacher_so_far").join(
        trail.select("proposal_id", "school_n_90", "school_n_180", "school_n_360"), "proposal_id")
    return {"flags": flags, "ordinal": ordinal, "dates": dates, "frequency": freq_t.join(
        freq_s, "proposal_id"), "rollup": rollup, "lengths": lengths, "price": price,
        "history": hist[0].join(hist[1], "proposal_id"), "activity": activity}


def block_columns(blocks: dict[str, DataFrame]) -> dict[str, list[str]]:
    return {k: [c for c in v.columns if c != "proposal_id"] for k, v in blocks.items()}


LOGISTIC_BLOCKS = ["ordinal", "dates", "frequency", "rollup", "flags"]
BOOSTED_BLOCKS = ["history", "activity", "rollup", "lengths", "ordinal", "price"]


def feature_table(spark: SparkSession, data_dir: str, names: list[str]) -> tuple[DataFrame, list[str]]:
    """Labeled base rows joined to the named blocks, checkpointed; and the feature names."""
    blocks = feature_blocks(spark, data_dir)
    cols = block_columns(blocks)
    base = labeled_proposals(spark, data_dir, [])
    table = _join_blocks(base, [blocks[n] for n in names])
    feats = [c for n in names for c in cols[n]]
    table = table.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in feats})
    return cut_lineage(table), feats


def is_train(cut: str = CUT):
    return F.col("label").isNotNull() & (F.col("date_posted") < F.to_date(F.lit(cut)))


def fit_and_score(table: DataFrame, features: list[str], estimator, train_rows=None,
                  score_rows=None) -> DataFrame:
    """Fit ``estimator`` on the training rows and return ``(proposal_id, score)`` of scored rows.

    The estimator sees the assembled ``features`` and the table's own columns.
    """
    train = table.filter(train_rows if train_rows is not None else is_train())
    scored = table if score_rows is None else table.filter(score_rows)
    assembled = models.assemble(train, features)
    model = estimator.fit(assembled.withColumn("label", F.col("label").cast("double")))
    pred = model.transform(models.assemble(scored, features))
    return pred.select("proposal_id", models.positive_probability(pred).alias("score"))


def logistic_estimator(reg: float = 0.05) -> Pipeline:
    """Logistic regression in which every frequent teacher and school has a weight of its own."""
    own = [f"{c}_own" for c in CODES]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=CODES, outputCols=own, handleInvalid="keep"),
        VectorAssembler(inputCols=["features", *own], outputCol="encoded"),
        LogisticRegression(featuresCol="encoded", labelCol="label", regParam=reg, maxIter=100, standardization=True)])


def boosted_estimator(rounds: int = 50) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", maxDepth=5, maxIter=rounds,
                         stepSize=0.1, seed=7)


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic probability of excitement from encoded features, for every proposal."""
    table, feats = feature_table(spark, data_dir, LOGISTIC_BLOCKS)
    return fit_and_score(table, feats, logistic_estimator())


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 boosted trees on history, activity, rollup, length, ordinal and price features."""
    table, feats = feature_table(spark, data_dir, BOOSTED_BLOCKS)
    return fit_and_score(table, feats, boosted_estimator())


def essay_vectors(spark: SparkSession, data_dir: str, min_df: int = 2,
                  max_df_share: float = 0.95, max_features: int = 5000) -> DataFrame:
    """``(proposal_id, tfidf)``: each essay's smoothed TF-IDF as a sparse vector.

    The fitted term list (at most ``max_features`` terms with their document
    frequencies) defines the vector slots; MLlib then counts the terms,
    multiplies each slot by its ``ln((1 + N) / (1 + df)) + 1`` weight and
    L2-normalises, all on the executors.  Proposals without an essay get an
    empty vector.
    """
    essays = Tables(spark, data_dir).proposal_essays.select("proposal_id", "essay")
    terms = text_ops.smooth_terms(essays, "proposal_id", "essay", min_df, max_df_share, max_features)
    docs = (Tables(spark, data_dir).proposals.select("proposal_id")
            .join(essays, "proposal_id", "left")
            .select("proposal_id", essay_tokens(F.col("essay")).alias("_tokens")))
    return text_ops.smooth_vectors(docs, "_tokens", terms.orderBy("term").collect(), "tfidf").select("proposal_id", "tfidf")


def text_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic probability of excitement from the essay's smoothed TF-IDF vector."""
    base = labeled_proposals(spark, data_dir, [])
    table = cut_lineage(base.join(essay_vectors(spark, data_dir), "proposal_id", "left"))
    lr = LogisticRegression(featuresCol="tfidf", labelCol="label", regParam=0.01, maxIter=100)
    model = lr.fit(table.filter(is_train()).withColumn("label", F.col("label").cast("double")))
    pred = model.transform(table)
    return pred.select("proposal_id", models.positive_probability(pred).alias("score"))


NB_CATEGORIES = ["school_state", "resource_type", "poverty_level", "grade_level",
                 "primary_focus_area"]


def naive_bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on one-hot categories and the essay TF-IDF vector."""
    base = labeled_proposals(spark, data_dir, NB_CATEGORIES)
    table = cut_lineage(base.join(essay_vectors(spark, data_dir), "proposal_id", "left"))
    idx = [f"{c}_idx" for c in NB_CATEGORIES]
    onehot = [f"{c}_oh" for c in NB_CATEGORIES]
    train = table.filter(is_train()).withColumn("label", F.col("label").cast("double"))
    indexer = StringIndexer(inputCols=NB_CATEGORIES, outputCols=idx, handleInvalid="keep").fit(train)
    encoder = OneHotEncoder(inputCols=idx, outputCols=onehot, handleInvalid="keep",
                            dropLast=False).fit(indexer.transform(train))
    assembler = VectorAssembler(inputCols=onehot + ["tfidf"], outputCol="features")

    def prepare(df: DataFrame) -> DataFrame:
        return assembler.transform(encoder.transform(indexer.transform(df)))

    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                       smoothing=1.0).fit(prepare(train))
    pred = model.transform(prepare(table))
    return pred.select("proposal_id", models.positive_probability(pred).alias("score"))


def period_column(date: str = "date_posted"):
    """'pre2008', 'yyyy-q' for 2008..2013, or '2014+'."""
    d = F.col(date)
    quarter = F.floor((F.month(d) - 1) / 3).cast("int") + 1
    return (F.when(d < F.to_date(F.lit("2008-01-01")), F.lit("pre2008"))
            .when(d >= F.to_date(F.lit("2014-01-01")), F.lit("2014+"))
            .otherwise(F.concat_ws("-", F.year(d).cast("string"), quarter.cast("string"))))


def _period_order(period: str) -> str:
    return {"pre2008": "0000", "2014+": "9999"}.get(period, period)


def period_scores(table: DataFrame, features: list[str], estimator_factory, past_only: bool,
                  parallelism: int = 4) -> DataFrame:
    """Score each period with a model trained on other (or only earlier) labeled periods.

    The periods are a small, bounded list (one per quarter); each fit is a
    distributed MLlib job over the persisted feature table.  A period whose
    training rows are empty or hold no positive label scores -1.
    """
    table = table.withColumn("period", period_column())
    labeled = table.filter(F.col("label").isNotNull())
    stats = {r.period: (r.n, r.pos) for r in labeled.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).collect()}
    periods = sorted((r.period for r in table.select("period").distinct().collect()),
                     key=_period_order)
    def score(period: str) -> DataFrame:
        if past_only:
            others = [q for q in stats if _period_order(q) < _period_order(period)]
        else:
            others = [q for q in stats if q != period]
        n = sum(stats[q][0] for q in others)
        pos = sum(stats[q][1] for q in others)
        target = table.filter(F.col("period") == period)
        if n == 0 or pos == 0:
            return target.select("proposal_id", "period", F.lit(-1.0).alias("score"))
        train_rows = F.col("label").isNotNull() & F.col("period").isin(others)
        s = fit_and_score(table, features, estimator_factory(), train_rows,
                          F.col("period") == period)
        return s.withColumn("period", F.lit(period)).select("proposal_id", "period", "score")

    # The per-period fits are independent jobs; submitting a few at a time
    # keeps the executors busy between the small stages of each fit.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(score, periods))
    return reduce(DataFrame.unionByName, parts)


def leave_period_out_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter scored by a logistic model trained on all other labeled quarters."""
    table, feats = feature_table(spark, data_dir, LOGISTIC_BLOCKS)
    return period_scores(table, feats, lambda: logistic_estimator(), past_only=False)


def past_only_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter scored by a logistic model trained on strictly earlier labeled quarters."""
    table, feats = feature_table(spark, data_dir, LOGISTIC_BLOCKS)
    return period_scores(table, feats, lambda: logistic_estimator(), past_only=True)


def cross_validation_table(table: DataFrame, features: list[str], folds: DataFrame,
                           test_folds: tuple[int, ...] = (10, 11, 12, 13),
                           rounds: int = 50, parallelism: int = 4) -> DataFrame:
    """Train and test AUC per tested fold, then min, mean, max and population sd."""
    spark = table.sparkSession
    data = cut_lineage(table.join(folds, "proposal_id"))
    counts = {(r.fold, r.label): r.n for r in data.groupBy("fold", "label").agg(
        F.count(F.lit(1)).alias("n")).collect()}

    def has_both(rows) -> bool:
        return all(any(counts.get((f, c), 0) for f in rows) for c in (0, 1))

    all_folds = {f for f, _ in counts}

    def run(k: int):
        if not (has_both({k}) and has_both(all_folds - {k})):
            return None
        train = data.filter(F.col("fold") != k)
        test = data.filter(F.col("fold") == k)
        model = boosted_estimator(rounds).fit(models.assemble(train, features).withColumn(
            "label", F.col("label").cast("double")))
        aucs = []
        for d in (train, test):
            pred = model.transform(models.assemble(d, features))
            pred = pred.withColumn("_p", models.positive_probability(pred))
            aucs.append(roc_auc(pred, "_p", "label").first().auc)
        return ("fold", k, float(aucs[0]), float(aucs[1]))

    # Folds are independent jobs; submitting them together lets the scheduler
    # fill the cluster while each boosting round waits on its own stages.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(test_folds)))) as pool:
        results = [r for r in pool.map(run, test_folds) if r is not None]
    folds_df = spark.createDataFrame(results, "stat string, fold int, train_auc double, "
                                              "test_auc double")
    summary = folds_df.agg(
        *[f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("mean", F.avg),
                                                     ("max", F.max), ("sd", F.stddev_pop))
          for c in ("train_auc", "test_auc")])
    stats = [summary.select(F.lit(name).alias("stat"), F.lit(None).cast("int").alias("fold"),
                            F.col(f"{name}_train_auc").alias("train_auc"),
                            F.col(f"{name}_test_auc").alias("test_auc"))
             for name in ("min", "mean", "max", "sd")]
    return reduce(DataFrame.unionByName, [folds_df] + stats)


def cross_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test AUC of the boosted classifier over time-ordered folds 10 to 13."""
    table, feats = feature_table(spark, data_dir, BOOSTED_BLOCKS)
    folds = prop.fold_assignment(labeled_proposals(spark, data_dir, []))
    return cross_validation_table(table, feats, folds)


def rescale_scores(scores: DataFrame, col: str = "score") -> DataFrame:
    """Min-max rescale only when some score lies outside [0, 1]."""
    b = scores.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    j = scores.crossJoin(F.broadcast(b))
    outside = (F.col("_lo") < 0) | (F.col("_hi") > 1)
    scaled = F.when(F.col("_hi") > F.col("_lo"),
                    (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(0.0)
    return j.withColumn(col, F.when(outside, scaled).otherwise(F.col(col))).drop("_lo", "_hi")


def score_proposal_excitement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every proposal posted from 2014-01-01 and write ``proposal_id,is_exciting`` CSV.

    Also writes the time-ordered cross-validation report of the same model.
    """
    table, feats = feature_table(spark, data_dir, BOOSTED_BLOCKS + ["flags", "dates"])
    folder = scratch_path(spark, "score_proposal_excitement")
    folds = prop.fold_assignment(labeled_proposals(spark, data_dir, []))

    def submission() -> None:
        scored = fit_and_score(table, feats, boosted_estimator(),
                               score_rows=F.col("date_posted") >= F.to_date(F.lit(CUT)))
        out = rescale_scores(scored).select("proposal_id", F.col("score").alias("is_exciting"))
        out.write.mode("overwrite").parquet(f"{folder}/scores")

    def report() -> None:
        cross_validation_table(table, feats, folds).write.mode("overwrite").parquet(
            f"{folder}/cross_validation")

    with ThreadPoolExecutor(max_workers=2) as pool:
        for job in [pool.submit(submission), pool.submit(report)]:
            job.result()
    written = spark.read.parquet(f"{folder}/scores")
    written.write.mode("overwrite").option("header", True).csv(f"{folder}/submission")
    return written


# Start dates of the outcome history in the design table, and what their columns are called.
DESIGN_STARTS = {None: "", "2012-01-01": "_2012"}


def with_history_columns(rows: DataFrame) -> DataFrame:
    """Adds earlier-day rates of every outcome and counts for every category, a column each, from one pass.

    The categories and outcomes themselves are left out.
    """
    outcomes = prop.OUTCOME_FLAGS + prop.OUTCOME_NUMBERS
    keep = [c for c in rows.columns if c not in {"proposal_id", "date_posted", *HISTORY_CATEGORIES, *outcomes}]
    found = history.target_rates_by_category(rows, "proposal_id", HISTORY_CATEGORIES, "date_posted", outcomes,
                                             list(DESIGN_STARTS), tuple(keep))
    groups = [f"{category}{start}" for category in HISTORY_CATEGORIES for start in DESIGN_STARTS.values()]
    rates = [f"{group}_{outcome}_rate" for group in groups for outcome in outcomes]
    return found.select("proposal_id", "date_posted", *keep, *(F.col("rates")[k].alias(name) for k, name in enumerate(rates)),
                        *(F.col("counts")[k].alias(f"{group}_cnt") for k, group in enumerate(groups)))


def proposal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full design table: history of all outcomes, encodings, rollups and text features, by (date, id).

    Every block is a per-proposal table joined on the id.  The history of all
    categories is computed together, where the rows already lie in order of dates.
    """
    t = Tables(spark, data_dir)
    labeled = prop.with_label(t.proposals, t.proposal_outcomes)
    te = encode.target_mean_encode(labeled.select("proposal_id", "school_city", "label"),
                                   "school_city", "label").select(
        "proposal_id", F.col("value").alias("school_city_mean"))
    idx = encode.category_index(t.proposals.select("proposal_id", "date_posted", "school_state"),
                                "school_state", ["date_posted", "proposal_id"], "state_code") \
        .select("proposal_id", "state_code")
    bins = encode.zscore_bins(t.proposals.select("proposal_id", *PRICE[:3]), PRICE[:3]) \
        .drop(*PRICE[:3])
    base = labeled.select("proposal_id", "label").join(categories_and_outcomes(spark, data_dir), "proposal_id")
    # The block of teacher and school history is part of the wide one.
    blocks = [block for name, block in feature_blocks(spark, data_dir).items() if name != "history"]
    narrow = cut_lineage(_join_blocks(base, [*blocks, te, idx, bins]))
    return with_history_columns(narrow).orderBy("date_posted", "proposal_id")


def feature_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proposal design table written as header CSV in (date, id) order, and read back.

    The sort is a range-partitioned shuffle, so part files hold consecutive
    date ranges; reading applies the written schema and the same order.
    """
    table = proposal_feature_table(spark, data_dir)
    path = f"{scratch_path(spark, 'feature_table_export')}/features"
    (table.write.option("header", True).option("nullValue", "")
     .option("dateFormat", "yyyy-MM-dd").csv(path))
    back = (spark.read.schema(table.schema).option("header", True).option("nullValue", "")
            .option("dateFormat", "yyyy-MM-dd").csv(path))
    return back.orderBy("date_posted", "proposal_id")
