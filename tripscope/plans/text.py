"""Text jobs over clean reviews: tokens, sentiment, aspects and word clouds in
three profiles.

* star profile: sentiment from star votes, keywords joined by ``,``
* occurrence profile: reviews matched to known attractions, sentiment from the
  fitted model averaged over word occurrences, keywords joined by ``、``
* review profile: generated attraction ids, sentiment averaged over reviews,
  numbered rows
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions import lexicons
from tripscope.operators import dashboard, relate, segmentation, summaries, text
from tripscope.operators.lookups import ranked_top
from tripscope.plans import destinations, reviews
from tripscope.sources.files import write_bulk_tsv, write_report_csv
from tripscope.sources.jdbc import write_jdbc
from tripscope.session import intermediate_tables, materialize
from tripscope.sources.tables import read_table

KEY = "text_key"


@dataclass(frozen=True)
class WordLists:
    """What a text job knows about words: the vocabulary that Chinese text is cut
    into, the stop words to leave out, and the keywords of each aspect."""

    vocabulary: Collection[str] = lexicons.default_vocabulary()
    stopwords: Collection[str] = lexicons.STOPWORDS
    aspects: Mapping[str, Collection[str]] = field(default_factory=lambda: lexicons.ASPECT_LEXICON)

    def with_stopword_file(self, spark: SparkSession, path: str) -> WordLists:
        """These lists with the stop words of a text file, one a line, added."""
        words = text.stopword_table(spark, self.stopwords, path).collect()
        return replace(self, stopwords=tuple(sorted(row["word"] for row in words)))


WORDS = WordLists()


class TextRun:
    """Shared inputs of one text job over a set of clean reviews.

    A hash of fixed length stands for each review text, in the review rows as in the
    token, tag, score and group tables. The text itself is kept once per distinct
    text, for segmentation, tagging and results that show it. Tables that feed several
    later steps are computed once and written to the shared checkpoint folder."""

    def __init__(self, clean: DataFrame, words: WordLists = WORDS):
        keyed = clean.withColumn(KEY, text.text_key(F.col("comment")))
        self.reviews = materialize(
            keyed.select("scenic_name", "comment_time", "star", KEY).where(F.col(KEY).isNotNull()), "keyed-reviews")
        self.texts = materialize(keyed.select(KEY, "comment").where(F.col(KEY).isNotNull()).distinct(), "texts")
        self.words = words
        self._tokens: dict[str, DataFrame] = {}
        self._model: DataFrame | None = None
        self._scores: DataFrame | None = None
        self._tags: DataFrame | None = None
        self.groups: dict[str, DataFrame] = {}

    def tokens(self, profile: str) -> DataFrame:
        if profile not in self._tokens:
            words = text.segment(F.col("comment"), self.words.vocabulary, self.words.stopwords, profile)
            tokens = self.texts.select(KEY, F.posexplode(words).alias("pos", "word"))
            self._tokens[profile] = materialize(tokens, f"tokens-{profile}")
        return self._tokens[profile]

    def occurrences(self, profile: str) -> DataFrame:
        return text.word_occurrences(self.tokens(profile), KEY)

    def model(self) -> DataFrame:
        if self._model is None:
            self._model = materialize(text.fit_sentiment_model(self.reviews, self.tokens("star"), KEY),
                                      "sentiment-model")
        return self._model

    def scores(self) -> DataFrame:
        if self._scores is None:
            self._scores = materialize(text.score_sentiment(self.texts, self.tokens("star"), self.model(), KEY),
                                       "sentiment-scores")
        return self._scores

    def tags(self) -> DataFrame:
        if self._tags is None:
            self._tags = materialize(
                text.tag_aspects(self.texts, lexicons.lexicon_pairs(self.words.aspects), "comment", KEY), "tags")
        return self._tags

    def scores_by_text(self) -> DataFrame:
        return self.scores().join(self.texts, KEY).select("comment", "p")


def _as_of(as_of: dt.date | None) -> Column:
    return F.lit(as_of).cast("date") if as_of is not None else F.current_date()


def review_tokens(spark: SparkSession, data_dir: str, profile: str = "star",
                  words: WordLists = WORDS) -> DataFrame:
    """Positioned tokens ``(comment, pos, word)`` of each distinct clean review text."""
    return text.tokenize(reviews.clean_review_rows(spark, data_dir), words.vocabulary, words.stopwords, profile)


def script_run_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-4 character Chinese runs of every distinct comment text."""
    texts = destinations.comment_load(spark, data_dir).select("content").distinct()
    return summaries.script_runs(texts)


def star_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per star with the star's sentiment vote."""
    return text.star_vote_counts(reviews.clean_review_rows(spark, data_dir))


def sentiment_model_fit(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Naive Bayes weights per training token, plus the prior row."""
    run = TextRun(reviews.clean_review_rows(spark, data_dir), words)
    return text.fit_sentiment_model(run.reviews, run.tokens("star"), KEY)


def sentiment_scores(clean: DataFrame, model: DataFrame | None = None, words: WordLists = WORDS) -> DataFrame:
    """``(comment, p)`` per distinct clean review text, with a given model or one
    fitted on the same reviews."""
    run = TextRun(clean, words)
    if model is None:
        return run.scores_by_text()
    scores = text.score_sentiment(run.texts, run.tokens("star"), model, KEY)
    return scores.join(run.texts, KEY).select("comment", "p")


def sentiment_scoring(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Probability of being positive for each distinct clean review text."""
    return sentiment_scores(reviews.clean_review_rows(spark, data_dir), words=words)


@intermediate_tables()
def run_sentiment_model_fit(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Fit the model and save it (Parquet) for later scoring."""
    sentiment_model_fit(spark, data_dir).write.mode("overwrite").parquet(out_path)


def aspect_tagging(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Travel aspects mentioned by each distinct clean review text."""
    return text.tag_aspects(reviews.clean_review_rows(spark, data_dir), lexicons.lexicon_pairs(words.aspects))


# ------------------------------------------------------------ star profile

def _star_groups(run: TextRun) -> DataFrame:
    """Rated clean reviews with generated ids, one row per (scenic_id, text)
    with row count, star sum and vote sum."""
    if "star" not in run.groups:
        rated = run.reviews.where(F.col("star").isNotNull())
        by_name = text.review_groups(rated, ["scenic_name"], {
            "star_sum": F.sum("star"),
            "votes": F.sum(F.coalesce(text.star_vote(F.col("star")), F.lit(0)))}, KEY)
        ids = reviews.attraction_dimension(run.reviews).select("scenic_name", "scenic_id")
        groups = relate.attach_ids_by_name(by_name, ids).drop("scenic_name")
        run.groups["star"] = materialize(groups, "groups-star")
    return run.groups["star"]


def star_word_cloud(clean: DataFrame, as_of: dt.date | None = None, run: TextRun | None = None) -> DataFrame:
    run = run or TextRun(clean)
    return text.vote_word_cloud(_star_groups(run), run.occurrences("star"), _as_of(as_of), KEY)


def star_aspect_scores(clean: DataFrame, run: TextRun | None = None) -> DataFrame:
    run = run or TextRun(clean)
    return text.aspect_scores_by_stars(_star_groups(run), run.tags(), run.occurrences("star"), 10, ",", KEY)


def star_profile_text_job(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                          words: WordLists = WORDS) -> DataFrame:
    """Per-attraction word cloud with sentiment from star votes."""
    clean = reviews.clean_review_rows(spark, data_dir)
    return star_word_cloud(clean, as_of, TextRun(clean, words))


def aspect_scores_by_stars(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Per attraction and aspect: mean star and the ten most frequent words."""
    clean = reviews.clean_review_rows(spark, data_dir)
    return star_aspect_scores(clean, TextRun(clean, words))


@intermediate_tables()
def run_star_profile_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None,
                         jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None,
                         words: WordLists = WORDS) -> None:
    """Write the star-profile word cloud, aspect scores and the attraction
    dimension they are numbered by (CSV with headers), and optionally publish
    the word cloud and aspect rows to relational tables."""
    out = out_dir.rstrip("/")
    clean = reviews.clean_review_rows(spark, data_dir)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    write_report_csv(reviews.attraction_dimension(clean), f"{out}/scenic_list")
    run = TextRun(clean, words)
    reports = {"scenic_word_cloud": star_word_cloud(clean, as_of, run),
               "scenic_aspect_analysis": star_aspect_scores(clean, run)}
    for name, report in reports.items():
        write_report_csv(report, f"{out}/{name}")
        if jdbc_url:
            written = spark.read.schema(report.schema).option("header", True).csv(f"{out}/{name}")
            write_jdbc(written, jdbc_url, name, jdbc_properties)


@intermediate_tables()
def run_bulk_load_files(spark: SparkSession, data_dir: str, out_dir: str, words: WordLists = WORDS) -> None:
    """Headerless TSV bulk-load files with the row key first: reviews,
    aspect rows keyed ``scenic_id_aspect`` and word rows keyed ``scenic_id_word``."""
    out = out_dir.rstrip("/")
    clean = reviews.clean_review_rows(spark, data_dir)
    run = TextRun(clean, words)
    write_bulk_tsv(reviews.review_bulk_rows(clean), f"{out}/reviews",
                   ["rowkey", "scenic_name", "comment_time", "year", "month", "day", "star", "comment"])
    aspects = star_aspect_scores(clean, run).withColumn(
        "rowkey", F.concat_ws("_", F.col("scenic_id").cast("string"), "aspect_name"))
    write_bulk_tsv(aspects, f"{out}/aspects", ["rowkey", "scenic_id", "aspect_name", "score", "keywords"])
    words = star_word_cloud(clean, run=run).withColumn(
        "rowkey", F.concat_ws("_", F.col("scenic_id").cast("string"), "word"))
    write_bulk_tsv(words, f"{out}/words", ["rowkey", "scenic_id", "word", "frequency", "sentiment", "create_time"])


# ------------------------------------------------------ occurrence profile

def _occurrence_groups(run: TextRun, spots: DataFrame) -> DataFrame:
    if "occurrence" not in run.groups:
        by_name = text.review_groups(run.reviews, ["scenic_name"], {}, KEY)
        ids = relate.name_to_greatest_id(spots, "scenic_name", "scenic_id")
        groups = relate.attach_ids_by_name(by_name, ids, how="inner").drop("scenic_name")
        run.groups["occurrence"] = materialize(text.with_p_sum(groups, run.scores(), 0.5, KEY),
                                               "groups-occurrence")
    return run.groups["occurrence"]


def occurrence_word_cloud(clean: DataFrame, spots: DataFrame, as_of: dt.date | None = None,
                          run: TextRun | None = None) -> DataFrame:
    run = run or TextRun(clean)
    return text.occurrence_word_cloud(_occurrence_groups(run, spots), run.occurrences("occurrence"),
                                      _as_of(as_of), KEY)


def occurrence_aspect_scores(clean: DataFrame, spots: DataFrame, run: TextRun | None = None) -> DataFrame:
    run = run or TextRun(clean)
    return text.aspect_scores_from_p(_occurrence_groups(run, spots), run.tags(),
                                     run.occurrences("occurrence"), "one_to_five", 5, "、", KEY)


def occurrence_profile_text_job(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                                words: WordLists = WORDS) -> DataFrame:
    """Word cloud of reviews of known attractions, sentiment by occurrence."""
    clean = reviews.clean_review_rows(spark, data_dir)
    return occurrence_word_cloud(clean, read_table(spark, data_dir, "scenic_spot"), as_of, TextRun(clean, words))


def aspect_scores_one_to_five(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Per known attraction and aspect: sentiment on a 1-5 scale and five top words."""
    clean = reviews.clean_review_rows(spark, data_dir)
    return occurrence_aspect_scores(clean, read_table(spark, data_dir, "scenic_spot"), TextRun(clean, words))


@intermediate_tables()
def run_occurrence_profile_job(spark: SparkSession, data_dir: str, out_dir: str,
                               attractions: DataFrame | None = None, as_of: dt.date | None = None,
                               words: WordLists = WORDS) -> int:
    """Write the occurrence-profile word cloud and 1-5 aspect scores as CSV.

    ``attractions`` is the (scenic_id, scenic_name) dimension, for example loaded
    from the relational store with :func:`read_jdbc`; by default the attraction
    table in ``data_dir``. Returns the number of clean reviews that matched no
    attraction."""
    out = out_dir.rstrip("/")
    clean = reviews.clean_review_rows(spark, data_dir)
    spots = attractions if attractions is not None else read_table(spark, data_dir, "scenic_spot")
    _, misses = reviews.known_attraction_matches(clean, spots)
    run = TextRun(clean, words)
    write_report_csv(occurrence_word_cloud(clean, spots, as_of, run), f"{out}/scenic_word_cloud")
    write_report_csv(occurrence_aspect_scores(clean, spots, run), f"{out}/scenic_aspect_analysis")
    return int(misses.first()["unmatched"])


# ---------------------------------------------------------- review profile

def _review_groups(run: TextRun) -> DataFrame:
    if "review" not in run.groups:
        # Blank texts have neither words nor aspects, so they add nothing to what is built on the groups.
        ids = relate.assign_dense_ids(run.reviews, "scenic_name", "scenic_id")
        by_name = text.review_groups(run.reviews, ["scenic_name"], {}, KEY)
        groups = relate.attach_ids_by_name(by_name, ids).drop("scenic_name")
        run.groups["review"] = materialize(text.with_p_sum(groups, run.scores(), None, KEY), "groups-review")
    return run.groups["review"]


def review_word_cloud(clean: DataFrame, as_of: dt.date | None = None, run: TextRun | None = None) -> DataFrame:
    run = run or TextRun(clean)
    cloud = text.review_word_cloud(_review_groups(run), run.occurrences("review"), _as_of(as_of), KEY)
    numbered = relate.number_rows(cloud, [F.col("scenic_id").asc(), F.col("frequency").desc(),
                                          F.col("word").asc()], "id")
    return numbered.select("id", "scenic_id", "word", "frequency", "sentiment", "create_time")


def review_aspect_scores(clean: DataFrame, run: TextRun | None = None) -> DataFrame:
    run = run or TextRun(clean)
    scores = text.aspect_scores_from_p(_review_groups(run), run.tags(), run.occurrences("review"),
                                       "zero_to_five", 10, "、", KEY)
    numbered = relate.number_rows(scores, ["scenic_id", "aspect_name"], "id")
    return numbered.select("id", "scenic_id", "aspect_name", "score", "keywords")


def review_profile_text_job(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                            words: WordLists = WORDS) -> DataFrame:
    """Numbered word cloud with sentiment averaged over reviews."""
    clean = reviews.clean_review_rows(spark, data_dir)
    return review_word_cloud(clean, as_of, TextRun(clean, words))


def aspect_scores_zero_to_five(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Per attraction and aspect: sentiment on a 0-5 scale, ten top words, numbered."""
    clean = reviews.clean_review_rows(spark, data_dir)
    return review_aspect_scores(clean, TextRun(clean, words))


@intermediate_tables()
def run_review_profile_job(spark: SparkSession, data_dir: str, out_dir: str,
                           as_of: dt.date | None = None, words: WordLists = WORDS) -> None:
    """Write the review-profile word cloud and 0-5 aspect scores (with ids) as CSV."""
    out = out_dir.rstrip("/")
    clean = reviews.clean_review_rows(spark, data_dir)
    run = TextRun(clean, words)
    write_report_csv(review_word_cloud(clean, as_of, run), f"{out}/scenic_word_cloud")
    write_report_csv(review_aspect_scores(clean, run), f"{out}/scenic_aspect_analysis")


# ---------------------------------------------------------------- periods

def _geography(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(name to greatest id, id to city and province) for attractions."""
    spots = read_table(spark, data_dir, "scenic_spot")
    ids = relate.name_to_greatest_id(spots, "scenic_name", "scenic_id")
    geo = relate.attach_geography(spots.select("scenic_id").distinct(), spots, read_table(spark, data_dir, "city"))
    return ids, geo.select("scenic_id", "city_id", "province_id")


def _period_groups(run: TextRun, ids: DataFrame, rated_only: bool, sums: dict[str, Column]) -> DataFrame:
    """Clean reviews of known attractions reduced per (name, year, month, text)
    before the names are mapped to ids."""
    rows = run.reviews.where(F.col("star").isNotNull()) if rated_only else run.reviews
    by_name = text.period_groups(rows, "scenic_name", sums, KEY)
    return relate.attach_ids_by_name(by_name, ids, how="inner").drop("scenic_name")


def word_cloud_by_period(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Word frequency, document count and sentiment per attraction by month,
    year and all time, with city and province ids."""
    run = TextRun(reviews.clean_review_rows(spark, data_dir), words)
    ids, geo = _geography(spark, data_dir)
    groups = _period_groups(run, ids, False, text.period_vote_sums())
    cloud = text.word_cloud_by_period(groups, run.occurrences("star"), KEY)
    return cloud.join(geo, "scenic_id", "left").select(
        "scenic_id", "city_id", "province_id", "stat_year", "stat_month", "word", "frequency",
        "doc_count", "sentiment")


def aspect_scores_by_period(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Aspect score, review count, positive share and keywords per attraction by
    month, year and all time, with city and province ids."""
    run = TextRun(reviews.clean_review_rows(spark, data_dir), words)
    ids, geo = _geography(spark, data_dir)
    groups = _period_groups(run, ids, True, text.period_star_sums())
    scores = text.aspect_scores_by_period(groups, run.tags(), run.occurrences("star"), key=KEY)
    return scores.join(geo, "scenic_id", "left").select(
        "scenic_id", "city_id", "province_id", "stat_year", "stat_month", "aspect_name", "score",
        "comment_count", "positive_ratio", "keywords")


def aspect_profile(spark: SparkSession, data_dir: str, scenic_id: int | None = None) -> DataFrame:
    """Aspect rows of one or all attractions, newest year first, all years."""
    rows = aspect_scores_by_period(spark, data_dir).select(
        "scenic_id", "stat_year", "stat_month", "aspect_name", "score", "comment_count",
        "positive_ratio", "keywords")
    if scenic_id is not None:
        rows = rows.where(F.col("scenic_id") == F.lit(scenic_id))
    order = [F.col("stat_year").desc_nulls_last(), F.col("scenic_id").asc(),
             F.col("stat_month").desc_nulls_last(), F.col("aspect_name").asc()]
    numbered = relate.number_rows(rows, order, "rank")
    return numbered.select(F.col("rank").cast("int").alias("rank"), "scenic_id", "stat_year", "stat_month",
                           "aspect_name", "score", "comment_count", "positive_ratio", "keywords")


def top_words(spark: SparkSession, data_dir: str, scenic_id: int | None = None, k: int = 50) -> DataFrame:
    """Top word-cloud rows by frequency, overall or for one attraction."""
    cloud = star_profile_text_job(spark, data_dir).select("scenic_id", "word", "frequency", "sentiment")
    if scenic_id is not None:
        cloud = cloud.where(F.col("scenic_id") == F.lit(scenic_id))
    order = [F.col("frequency").desc(), F.col("scenic_id").asc(), F.col("word").asc()]
    return ranked_top(cloud, order, k)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """About the top words of all comments, with counts to 1 %, from summaries of fixed size."""
    return summaries.approx_word_cloud(destinations.comment_load(spark, data_dir), k)


def sentiment_holdout_accuracy(spark: SparkSession, data_dir: str, folds: int = 5, test_fold: int = 0) -> DataFrame:
    """Held-out check of the sentiment model: texts are split into ``folds`` by a
    hash of their key (copies of a text stay together), the model is fitted on the
    other folds and scored on ``test_fold``. One row: voting test reviews, the
    share the model labels correctly (``p > 0.5`` for +1), and the share of the
    majority class as the baseline to beat."""
    run = TextRun(reviews.clean_review_rows(spark, data_dir))
    fold = F.pmod(F.xxhash64(KEY), F.lit(folds))
    train = run.reviews.where(fold != test_fold)
    test = run.reviews.where(fold == test_fold)
    tokens = run.tokens("star")
    model = text.fit_sentiment_model(train, tokens.where(fold != test_fold), KEY)
    scores = text.score_sentiment(run.texts.where(fold == test_fold), tokens.where(fold == test_fold), model, KEY)
    labelled = test.select(KEY, text.star_vote(F.col("star")).alias("vote")).where(F.col("vote").isin(1, -1))
    judged = labelled.join(scores, KEY)
    correct = ((F.col("p") > 0.5) == (F.col("vote") == 1)).cast("int")
    positive = (F.col("vote") == 1).cast("int")
    return judged.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.round(F.avg(correct), 4).alias("accuracy"),
        F.round(F.greatest(F.avg(positive), F.lit(1) - F.avg(positive)), 4).alias("majority_share"))


def review_vocabulary(spark: SparkSession, data_dir: str, min_count: int = 5, min_pmi: float = 3.0) -> DataFrame:
    """Words learned from the distinct clean review texts (frequent, cohesive
    Chinese n-grams), usable as the segmentation vocabulary."""
    return text.learn_vocabulary(reviews.clean_review_rows(spark, data_dir), min_count=min_count, min_pmi=min_pmi)


def comment_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word`` and ``freq`` of all short Chinese runs in the comments."""
    return summaries.script_run_counts(destinations.comment_load(spark, data_dir)).toDF("word", "freq")


def dictionary_segmentation(spark: SparkSession, data_dir: str, dictionary: DataFrame | None = None) -> DataFrame:
    """The most probable words of each distinct clean review text, by a frequency dictionary; by
    default the one that the comments themselves give."""
    words = dictionary if dictionary is not None else materialize(comment_dictionary(spark, data_dir), "dictionary")
    return segmentation.most_probable_words(reviews.clean_review_rows(spark, data_dir), words)


def attraction_dashboard_documents(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """A document for each attraction: its latest months, aspect scores and top words."""
    run = TextRun(reviews.clean_review_rows(spark, data_dir), words)
    ids, _ = _geography(spark, data_dir)
    occurrences = run.occurrences("star")
    aspects = text.aspect_scores_by_period(_period_groups(run, ids, True, text.period_star_sums()), run.tags(), occurrences,
                                           key=KEY, periods=text.ALL_TIME)
    cloud = text.word_cloud_by_period(_period_groups(run, ids, False, text.period_vote_sums()), occurrences, KEY, text.ALL_TIME)
    return dashboard.attraction_documents(*[read_table(spark, data_dir, t) for t in ("scenic_spot", "review_fact")], aspects, cloud)


@intermediate_tables()
def run_attraction_dashboard_documents(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the documents, replacing those of an earlier run."""
    attraction_dashboard_documents(spark, data_dir).write.mode("overwrite").parquet(out_path)


def monthly_word_sums(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Word sums of each attraction and month, which later ones can be added to."""
    run = TextRun(reviews.clean_review_rows(spark, data_dir), words)
    groups = _period_groups(run, _geography(spark, data_dir)[0], False, text.period_vote_sums())
    return text.monthly_word_sums(groups, run.occurrences("star"), KEY)


def regional_word_cloud(spark: SparkSession, data_dir: str, months: DataFrame | None = None) -> DataFrame:
    """Word clouds of cities and provinces by month, year and all time, from the monthly sums of
    their attractions."""
    sums = monthly_word_sums(spark, data_dir) if months is None else months
    return text.word_cloud_of_months(text.by_region(sums, _geography(spark, data_dir)[1]), ["level", "region_id"])


@intermediate_tables()
def run_regional_word_cloud(spark: SparkSession, data_dir: str, sums_path: str, out_path: str) -> None:
    """Add the monthly sums of new reviews to those in ``sums_path`` and write the word clouds of all."""
    monthly_word_sums(spark, data_dir).write.mode("append").parquet(sums_path)
    regional_word_cloud(spark, data_dir, spark.read.parquet(sums_path)).write.mode("overwrite").parquet(out_path)


def regional_aspect_scores(spark: SparkSession, data_dir: str, words: WordLists = WORDS) -> DataFrame:
    """Aspect scores of cities and provinces by month, year and all time; every review weighs the same."""
    run = TextRun(reviews.clean_review_rows(spark, data_dir), words)
    ids, geography = _geography(spark, data_dir)
    groups = _period_groups(run, ids, True, text.period_star_sums()).join(geography, "scenic_id").drop("scenic_id")
    # Attractions are added up in their city at once: there are far fewer cities, and their number hardly grows.
    sums = text.monthly_aspect_sums(groups, run.tags(), run.occurrences("star"), KEY, ["city_id", "province_id"])
    stored = [materialize(s, f"monthly-{name}") for s, name in zip(sums, ("stars", "words"), strict=True)]
    return text.aspect_scores_of_months(*[text.by_level(s) for s in stored], ["level", "region_id"])
