"""Text analytics: segmentation, sentiment, aspects, word clouds.

Design notes for scale:

* Segmentation is one ``regexp_extract_all`` per text. Its alternation lists
  the vocabulary words longest first, so at each position the regex engine takes
  the longest word, else one character: dictionary longest-match cutting inside
  whole-stage code generation, with no Python.
* Texts are tokenized once per distinct text. Reviews are first reduced to one
  row per (attraction, text) with their row count and star or sentiment sums,
  so a review crawled a thousand times is joined to its tokens once.
* Global model totals (token counts, class sizes) enter row expressions as
  scalar subqueries, which Spark evaluates once; there is no cross join.
* Top-k keywords per group use a ``row_number`` filter, which Spark turns into
  a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.numbers import mean_half_up
from tripscope.functions.text import WHITESPACE_CLASS, py_strip
from tripscope.session import materialize

CJK = "\\x{4e00}-\\x{9fff}"
PROFILES = ("star", "occurrence", "review")
P_DECIMAL = "decimal(12,6)"


# ---------------------------------------------------------------- segmentation

def _is_cjk_word(word: str) -> bool:
    return bool(word) and all("一" <= ch <= "鿿" for ch in word)


# The characters of Chinese runs, and no others, are renumbered into plane 16's
# private-use area before words are matched.
CODE_BASE = 0x100000


def _trie(words: Iterable[str]) -> str:
    """Regex alternation of ``words`` as a prefix tree; at each node longer
    continuations are tried before the word ending there, so a match is always
    the longest word."""
    root: dict = {}
    for word in words:
        node = root
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        alts = [ch + emit(child) for ch, child in sorted(node.items()) if ch]
        if "" in node:
            return "(?:" + "|".join(alts) + ")?" if alts else ""
        return alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"
    return emit(root)


class VocabularyCode:
    """A vocabulary compiled for :func:`segment`.

    Java regex tests a large set of CJK characters one by one, so the
    vocabulary's characters are renumbered (with ``translate``, a hash lookup
    per character) into a contiguous private block, first characters lowest.
    "Does a word start here" is then a single range check, and the words form a
    prefix-tree alternation tried only where a word can start."""

    def __init__(self, vocabulary: Iterable[str]):
        words = sorted({w for w in vocabulary if len(w) > 1 and _is_cjk_word(w)})
        firsts = sorted({w[0] for w in words})
        rest = sorted({ch for w in words for ch in w} - set(firsts))
        chars = firsts + rest
        code = {ch: chr(CODE_BASE + i) for i, ch in enumerate(chars)}
        self.source = "".join(chars)
        self.target = "".join(code[ch] for ch in chars)
        self.words_pattern = ""
        if words:
            lo, hi = CODE_BASE, CODE_BASE + len(firsts) - 1
            encoded = ["".join(code[ch] for ch in w) for w in words]
            self.words_pattern = f"(?=[\\x{{{lo:x}}}-\\x{{{hi:x}}}])(?:{_trie(encoded)})"

    def encode(self, text: Column) -> Column:
        return F.translate(text, self.source, self.target) if self.source else text

    def decode(self, token: Column) -> Column:
        return F.translate(token, self.target, self.source) if self.source else token


def run_pattern(profile: str = "star") -> str:
    """The Java regex whose successive matches over a text are its maximal runs of
    Chinese (U+4E00-U+9FFF), of other letters, digits and ``_`` and, outside the
    star profile, of other non-space characters."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    parts = [f"[{CJK}]+", f"[[\\p{{L}}\\p{{N}}_]&&[^{CJK}]]+"]
    if profile != "star":
        parts.append(f"[^{WHITESPACE_CLASS}\\p{{L}}\\p{{N}}_{CJK}]+")
    return "|".join(parts)


def segment(text: Column, vocabulary: Iterable[str], stopwords: Iterable[str],
            profile: str = "star") -> Column:
    """Array of surviving tokens of ``text`` in order: Chinese runs cut left to
    right by longest vocabulary word (else one character), runs of other
    letters, digits and ``_``, and outside the star profile runs of other
    non-space characters; stop words, one-character tokens and, in the star
    profile, all-digit tokens are dropped. The star profile first blanks every
    character that is not a letter, digit, ``_`` or Chinese."""
    code = vocabulary if isinstance(vocabulary, VocabularyCode) else VocabularyCode(vocabulary)
    source = text
    if profile == "star":
        source = F.regexp_replace(text, f"[^\\p{{L}}\\p{{N}}_{CJK}]", " ")
    runs = F.regexp_extract_all(source, F.lit(run_pattern(profile)), 0)

    def cut(run: Column) -> Column:
        # A Chinese character where no word starts is a token of its own, and those are dropped.
        words = F.regexp_extract_all(code.encode(run), F.lit(code.words_pattern or "(?!)"), 0)
        return F.when(run.rlike(f"\\A[{CJK}]"), F.transform(words, code.decode)).otherwise(F.array(run))
    stop = sorted(set(stopwords))
    stop_arr = F.array(*[F.lit(w) for w in stop]) if stop else F.array().cast("array<string>")

    def keep(t: Column) -> Column:
        ok = (F.length(t) > 1) & ~F.array_contains(stop_arr, t)
        if profile == "star":
            ok = ok & ~t.rlike("\\A\\p{Nd}+\\z")
        return ok
    return F.filter(F.flatten(F.transform(runs, cut)), keep)


def text_key(text: Column) -> Column:
    """A key of fixed length for a text, equal for equal texts; NULL for NULL."""
    return F.unhex(F.sha2(text, 256))


def tokenize(texts: DataFrame, vocabulary: Iterable[str], stopwords: Iterable[str],
             profile: str = "star", text_col: str = "comment") -> DataFrame:
    """One row per distinct text and surviving token: ``(text, pos, word)``."""
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    tokens = segment(F.col(text_col), vocabulary, stopwords, profile)
    return distinct.select(text_col, F.posexplode(tokens).alias("pos", "word"))


def word_occurrences(tokens: DataFrame, text_col: str = "comment") -> DataFrame:
    """``(text, word, occ)``: how often each word occurs in each distinct text."""
    # Dealt out by text, they are joined to reviews of the texts without another shuffle.
    return tokens.repartition(text_col).groupBy(text_col, "word").agg(F.count(F.lit(1)).alias("occ"))


# ------------------------------------------------------------------- sentiment

def star_vote(star: Column) -> Column:
    """+1 for star >= 4, -1 for star <= 2, 0 for 3, NULL for NULL."""
    return (F.when(star >= 4, F.lit(1)).when(star <= 2, F.lit(-1))
             .when(star.isNotNull(), F.lit(0)).cast("int"))


def star_vote_counts(clean: DataFrame) -> DataFrame:
    """Clean reviews per star value (NULL included) with the star's vote."""
    return clean.groupBy("star").agg(F.count(F.lit(1)).alias("reviews")).select(
        "star", star_vote(F.col("star")).alias("vote"), "reviews")


def fit_sentiment_model(clean: DataFrame, tokens: DataFrame, key: str = "comment") -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing on star-labelled reviews.

    Training rows are clean reviews voting +1 or -1, each row counted. One row
    per training token with its occurrences in positive and negative reviews and
    ``weight = ln((pos+1)/(Tp+V)) - ln((neg+1)/(Tn+V))``, plus one row with a
    NULL word holding the prior ``ln(P/N)`` and P, N as counts. ``key`` names the
    column of both inputs that holds the text or stands for it."""
    vote = star_vote(F.col("star"))
    per_text = clean.where(vote.isin(1, -1)).groupBy(key).agg(
        F.count_if(vote == 1).alias("pos_n"), F.count_if(vote == -1).alias("neg_n"))
    # Each token row is one occurrence, so summing the text's class counts over
    # token rows gives occurrences per class without a (text, word) pre-count.
    labelled = tokens.select(key, "word").join(per_text, key)
    words = labelled.groupBy("word").agg(
        F.sum("pos_n").cast("long").alias("pos_count"),
        F.sum("neg_n").cast("long").alias("neg_count"))
    totals = words.agg(F.struct(F.sum("pos_count").alias("tp"), F.sum("neg_count").alias("tn"),
                                F.count(F.lit(1)).alias("v")).alias("t")).scalar()
    tp, tn, v = totals.getField("tp"), totals.getField("tn"), totals.getField("v")
    weighted = words.select(
        "word", "pos_count", "neg_count",
        (F.log((F.col("pos_count") + 1) / (tp + v)) - F.log((F.col("neg_count") + 1) / (tn + v)))
        .alias("weight"))
    classes = per_text.agg(F.sum("pos_n").cast("long").alias("pos_count"),
                           F.sum("neg_n").cast("long").alias("neg_count"))
    prior = classes.select(F.lit(None).cast("string").alias("word"), "pos_count", "neg_count",
                           (F.log(F.col("pos_count")) - F.log(F.col("neg_count"))).alias("weight"))
    return weighted.unionByName(prior)


def score_sentiment(texts: DataFrame, tokens: DataFrame, model: DataFrame,
                    text_col: str = "comment", clamp: float = 30.0) -> DataFrame:
    """``(text, p)`` for each distinct text: the prior plus the weights of its
    token occurrences (unknown tokens add nothing), clamped, through the
    logistic function, rounded half up to 6 places."""
    weights = model.where(F.col("word").isNotNull()).select("word", "weight")
    prior = model.where(F.col("word").isNull()).select("weight").scalar()
    sums = tokens.join(weights, "word").groupBy(text_col).agg(F.sum("weight").alias("_w"))
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    logit = prior + F.coalesce(F.col("_w"), F.lit(0.0))
    clamped = F.greatest(F.lit(-clamp), F.least(F.lit(clamp), logit))
    p = F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-clamped)), 6)
    return distinct.join(sums, text_col, "left").select(text_col, p.alias("p"))


def stopword_table(spark, defaults: Iterable[str], path: str | None = None) -> DataFrame:
    """Distinct stop words: the built-in ones plus the trimmed, non-blank lines of
    an optional text file, as a one-column ``word`` table."""
    builtin = spark.createDataFrame([(w,) for w in defaults], T.StructType([T.StructField("word", T.StringType())]))
    if path is None:
        return builtin.distinct()
    lines = spark.read.text(path).select(py_strip(F.col("value")).alias("word")).where(F.col("word") != "")
    return builtin.unionByName(lines).distinct()


def learn_vocabulary(texts: DataFrame, text_col: str = "comment", min_len: int = 2, max_len: int = 4,
                     min_count: int = 5, min_pmi: float = 3.0) -> DataFrame:
    """Words learned from the texts themselves: Chinese n-grams of ``min_len`` to
    ``max_len`` characters occurring at least ``min_count`` times (each distinct
    text once) whose weakest split still has pointwise mutual information of at
    least ``min_pmi`` (natural log): ``ln(c(w) T / (c(a) c(b)))`` over every way
    of cutting ``w`` into ``a`` and ``b``, with ``T`` the number of Chinese
    characters. Returns ``(word, cnt, pmi)``.

    All n-gram counting is a map-side-combined aggregate. Its result is stored, without what is
    too rare to be a word or part of one; the split checks join it with itself on the parts."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{CJK}]+"), 0)
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()

    def grams_of_length(run: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(run) - n + 1, F.lit(1)))
        return F.filter(F.transform(starts, lambda i: F.substring(run, i, n)), lambda g: F.length(g) == n)

    def grams(run: Column) -> Column:
        return F.flatten(F.array(*[grams_of_length(run, n) for n in range(1, max_len + 1)]))
    all_grams = distinct.select(F.explode(F.flatten(F.transform(runs, grams))).alias("g"))
    # A part occurs wherever its word does, so at least as often.
    counts = materialize(all_grams.groupBy("g").agg(F.count(F.lit(1)).alias("cnt"))
                         .where((F.col("cnt") >= min_count) | (F.length("g") == 1)), "n-grams")
    chars = counts.where(F.length("g") == 1)
    total = chars.agg(F.sum("cnt")).scalar()
    candidates = counts.where(F.length("g").between(min_len, max_len) & (F.col("cnt") >= min_count))
    splits = candidates.select("g", "cnt", F.explode(F.sequence(F.lit(1), F.length("g") - 1)).alias("k")) \
        .select("g", "cnt", F.substring("g", 1, F.col("k")).alias("a"),
                F.expr("substring(g, k + 1)").alias("b"))
    parts = counts.select(F.col("g").alias("p"), F.col("cnt").alias("pc"))
    scored = (splits.join(parts.withColumnRenamed("p", "a").withColumnRenamed("pc", "ca"), "a")
                    .join(parts.withColumnRenamed("p", "b").withColumnRenamed("pc", "cb"), "b")
                    .select("g", "cnt", (F.log("cnt") + F.log(total) - F.log("ca") - F.log("cb")).alias("pmi")))
    best = scored.groupBy("g", "cnt").agg(F.min("pmi").alias("pmi"))
    return best.where(F.col("pmi") >= min_pmi).select(F.col("g").alias("word"), "cnt", "pmi")


# --------------------------------------------------------------------- aspects

def tag_aspects(texts: DataFrame, lexicon: Sequence[tuple[str, str]], text_col: str = "comment",
                key_col: str | None = None) -> DataFrame:
    """``(text, aspect_name)`` for each distinct text and each aspect one of whose
    keywords occurs in the raw text (case-sensitive substring). The lexicon is a
    list of ``(aspect_name, keyword)`` pairs, compiled into the expression."""
    by_aspect: dict[str, list[str]] = {}
    for aspect, keyword in lexicon:
        by_aspect.setdefault(aspect, [])
        if keyword not in by_aspect[aspect]:
            by_aspect[aspect].append(keyword)
    text = F.col(text_col)
    hits = F.array(*[
        F.when(F.exists(F.array(*[F.lit(k) for k in words]), lambda k: text.contains(k)), F.lit(aspect))
        for aspect, words in sorted(by_aspect.items())])
    if key_col is None:
        distinct = texts.select(text_col).where(text.isNotNull()).distinct()
        return distinct.select(text_col, F.explode(F.filter(hits, lambda a: a.isNotNull())).alias("aspect_name"))
    return texts.select(key_col, F.explode(F.filter(hits, lambda a: a.isNotNull())).alias("aspect_name"))


# ------------------------------------------------------------------ keywords

def top_keywords(counts: DataFrame, group_cols: Sequence[str], k: int, sep: str,
                 out_col: str = "keywords") -> DataFrame:
    """Per group, the ``k`` words with the highest ``cnt`` (ties to the smaller
    word) joined by ``sep`` in that order."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc("cnt"), F.asc("word"))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("_r"), F.col("word"))))
    return top.groupBy(*group_cols).agg(
        F.array_join(F.transform(ordered, lambda s: s["word"]), sep).alias(out_col))


# --------------------------------------------------------------- word clouds

def review_groups(reviews: DataFrame, keys: Sequence[str], sums: dict[str, Column],
                  text: str = "comment") -> DataFrame:
    """Reduce review rows to one row per (keys..., text) with ``n`` rows and the
    given sums. Repeated crawls collapse here, before any join with tokens."""
    return reviews.groupBy(*keys, text).agg(
        F.count(F.lit(1)).alias("n"), *[expr.alias(name) for name, expr in sums.items()])


def vote_word_cloud(groups: DataFrame, occ: DataFrame, as_of: Column, key: str = "comment") -> DataFrame:
    """Per scenic_id and word: occurrences and the sign of the star votes summed
    over occurrences (star profile). ``groups`` holds one row per (scenic_id,
    comment) with ``n`` rows and their vote sum ``votes``."""
    joined = groups.join(occ, key)
    return joined.groupBy("scenic_id", "word").agg(
        F.sum(F.col("n") * F.col("occ")).cast("long").alias("frequency"),
        F.sum(F.col("votes") * F.col("occ")).alias("_v"),
    ).select("scenic_id", "word", "frequency", F.signum("_v").cast("int").alias("sentiment"),
             as_of.alias("create_time"))


def occurrence_word_cloud(groups: DataFrame, occ: DataFrame, as_of: Column, key: str = "comment",
                          upper: str = "0.55", lower: str = "0.45") -> DataFrame:
    """Per scenic_id and word: occurrences and a label from the mean ``p`` over
    occurrences: 1 above ``upper``, -1 below ``lower``, else 0 (exact decimals).
    ``groups`` holds (scenic_id, comment, n, p_sum)."""
    joined = groups.join(occ, key)
    agg = joined.groupBy("scenic_id", "word").agg(
        F.sum(F.col("n") * F.col("occ")).cast("long").alias("frequency"),
        F.sum(F.col("p_sum") * F.col("occ")).alias("_ps"))
    f = F.col("frequency")
    label = (F.when(F.col("_ps") > f * F.lit(upper).cast("decimal(4,2)"), 1)
              .when(F.col("_ps") < f * F.lit(lower).cast("decimal(4,2)"), -1).otherwise(0))
    return agg.select("scenic_id", "word", "frequency", label.cast("int").alias("sentiment"),
                      as_of.alias("create_time"))


def review_word_cloud(groups: DataFrame, occ: DataFrame, as_of: Column, key: str = "comment",
                      upper: float = 0.6, lower: float = 0.4) -> DataFrame:
    """Per scenic_id and word: occurrences and a label from the mean ``p`` over
    the reviews containing the word (each review once), rounded to 6 places:
    1 at or above ``upper``, -1 at or below ``lower``, else 0.
    ``groups`` holds (scenic_id, comment, n, p_sum)."""
    joined = groups.join(occ, key)
    agg = joined.groupBy("scenic_id", "word").agg(
        F.sum(F.col("n") * F.col("occ")).cast("long").alias("frequency"),
        F.sum("n").alias("_docs"),
        F.sum("p_sum").alias("_ps"))
    mean = mean_half_up(F.col("_ps"), F.col("_docs"), 6, 6)
    label = F.when(mean >= upper, 1).when(mean <= lower, -1).otherwise(0)
    return agg.select("scenic_id", "word", "frequency", label.cast("int").alias("sentiment"),
                      as_of.alias("create_time"))


# -------------------------------------------------------------- aspect scores

def _aspect_rows(groups: DataFrame, tags: DataFrame, occ: DataFrame,
                 require_tokens: bool, key: str) -> tuple[DataFrame, DataFrame]:
    per = groups
    if require_tokens:
        per = per.join(occ.select(key).distinct(), key, "left_semi")
    tagged = per.join(tags, key)
    counts = tagged.join(occ, key).groupBy("scenic_id", "aspect_name", "word").agg(
        F.sum(F.col("n") * F.col("occ")).alias("cnt"))
    return tagged, counts


def aspect_scores_by_stars(groups: DataFrame, tags: DataFrame, occ: DataFrame, k: int = 10,
                           sep: str = ",", key: str = "comment") -> DataFrame:
    """Per scenic_id and aspect: mean star (2 places) of tagged reviews, with or
    without tokens, and their ``k`` most frequent words (NULL when none).
    ``groups`` holds (scenic_id, comment, n, star_sum)."""
    tagged, counts = _aspect_rows(groups, tags, occ, False, key)
    scores = tagged.groupBy("scenic_id", "aspect_name").agg(
        mean_half_up(F.sum("star_sum"), F.sum("n"), 2).alias("score"))
    words = top_keywords(counts, ["scenic_id", "aspect_name"], k, sep)
    return scores.join(words, ["scenic_id", "aspect_name"], "left").select(
        "scenic_id", "aspect_name", "score", "keywords")


def aspect_scores_from_p(groups: DataFrame, tags: DataFrame, occ: DataFrame, scale: str, k: int,
                         sep: str, key: str = "comment") -> DataFrame:
    """Per scenic_id and aspect over tagged reviews that have tokens: the mean of
    ``1 + 4p`` (scale ``one_to_five``) or ``5p`` clamped to [0, 5]
    (``zero_to_five``), exact on 6-place ``p``, 2 places; and the top ``k`` words.
    ``groups`` holds (scenic_id, comment, n, p_sum)."""
    tagged, counts = _aspect_rows(groups, tags, occ, True, key)
    agg = tagged.groupBy("scenic_id", "aspect_name").agg(F.sum("p_sum").alias("_ps"), F.sum("n").alias("_n"))
    if scale == "one_to_five":
        score = mean_half_up(F.col("_n") + F.lit(4) * F.col("_ps"), F.col("_n"), 2, 6)
    elif scale == "zero_to_five":
        raw = mean_half_up(F.lit(5) * F.col("_ps"), F.col("_n"), 2, 6)
        score = F.least(F.lit(5.0), F.greatest(F.lit(0.0), raw))
    else:
        raise ValueError(f"unknown scale {scale!r}")
    scores = agg.select("scenic_id", "aspect_name", score.alias("score"))
    words = top_keywords(counts, ["scenic_id", "aspect_name"], k, sep)
    return scores.join(words, ["scenic_id", "aspect_name"], "left").select(
        "scenic_id", "aspect_name", "score", "keywords")


# ------------------------------------------------------------------- periods

PERIOD_SETS = (["y", "m"], ["y"], [])
ALL_TIME = ([],)


def period_groups(reviews: DataFrame, key: str, sums: dict[str, Column], text: str = "comment") -> DataFrame:
    """Reviews with a time reduced to one row per (key, year ``y``, month ``m``,
    text) with ``n`` rows and the given sums; rows without a time are left out."""
    timed = reviews.where(F.col("comment_time").isNotNull()).withColumn("y", F.year("comment_time")) \
        .withColumn("m", F.month("comment_time"))
    return review_groups(timed, [key, "y", "m"], sums, text)


def period_vote_sums() -> dict[str, Column]:
    return {"votes": F.sum(F.coalesce(star_vote(F.col("star")), F.lit(0)))}


def period_star_sums() -> dict[str, Column]:
    return {"star_sum": F.sum("star"), "pos": F.count_if(F.col("star") >= 4)}


def monthly_word_sums(groups: DataFrame, occ: DataFrame, key: str = "comment") -> DataFrame:
    """Per scenic_id, word, year ``y`` and month ``m``: occurrences, reviews containing the word and the
    star ``votes`` over occurrences. Such sums add up, over time, regions and batches of reviews.
    ``groups`` comes from :func:`period_groups` with :func:`period_vote_sums`, keyed by scenic_id."""
    return groups.join(occ, key).groupBy("scenic_id", "word", "y", "m").agg(
        F.sum(F.col("n") * F.col("occ")).alias("frequency"), F.sum("n").alias("doc_count"),
        F.sum(F.col("votes") * F.col("occ")).alias("votes"))


def word_cloud_of_months(months: DataFrame, owner: Sequence[str], periods: Sequence[Sequence[str]] = PERIOD_SETS) -> DataFrame:
    """Monthly word sums added up per ``owner``, word and period (month, year with NULL month, all
    time with both NULL), with the sign of the votes as ``sentiment``."""
    agg = months.groupingSets([[*owner, "word", *s] for s in periods], *owner, "word", "y", "m").agg(
        F.sum("frequency").cast("long").alias("frequency"), F.sum("doc_count").cast("long").alias("doc_count"), F.sum("votes").alias("_v"))
    return agg.select(*owner, F.col("y").alias("stat_year"), F.col("m").alias("stat_month"), "word",
                      "frequency", "doc_count", F.signum("_v").cast("int").alias("sentiment"))


def monthly_aspect_sums(groups: DataFrame, tags: DataFrame, occ: DataFrame, key: str = "comment",
                        owner: Sequence[str] = ("scenic_id",)) -> tuple[DataFrame, DataFrame]:
    """Per ``owner``, aspect, year ``y`` and month ``m``: the sum of stars, reviews ``n`` and positive ones
    ``pos``; and per owner, month and word its occurrences in each aspect's reviews, in a column ``cnt:``
    and the aspect's name (NULL: none). ``groups`` comes from :func:`period_groups` with
    :func:`period_star_sums`, keyed by the owner's columns."""
    month = [*owner, "y", "m"]
    stars = groups.join(tags, key).groupBy(*month, "aspect_name").agg(*[F.sum(c).alias(c) for c in ("star_sum", "n", "pos")])
    # A text has several aspects. With a column for each, its words are joined and added up once.
    names = sorted(row[0] for row in tags.select("aspect_name").distinct().collect())
    flags = tags.groupBy(key).agg(*[F.count_if(F.col("aspect_name") == a).alias(f"cnt:{a}") for a in names])
    counts = groups.join(flags, key).join(occ, key).groupBy(*month, "word").agg(
        *[F.sum(F.when(F.col(_quoted(c)) > 0, F.col("n") * F.col("occ") * F.col(_quoted(c)))).alias(c) for c in flags.columns if c.startswith("cnt:")])
    return stars, counts


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def aspect_scores_of_months(stars: DataFrame, counts: DataFrame, owner: Sequence[str], k: int = 10, sep: str = ",",
                            periods: Sequence[Sequence[str]] = PERIOD_SETS) -> DataFrame:
    """Monthly aspect sums added up per ``owner``, aspect and period: mean star (2 places), tagged
    reviews, percent of them with star >= 4 (2 places) and the top ``k`` words (NULL without tokens)."""
    # Years and months are never NULL below the grouping, so -1 marks a rolled-up level.
    period_keys = [F.coalesce(F.col("y"), F.lit(-1)).alias("py"), F.coalesce(F.col("m"), F.lit(-1)).alias("pm")]
    own = [*owner, "aspect_name"]
    scored = stars.groupingSets([[*own, *s] for s in periods], *own, "y", "m").agg(
        F.sum("star_sum").alias("_s"), F.sum("n").alias("comment_count"), F.sum("pos").alias("_pos")).select(
        *own, "y", "m", *period_keys, mean_half_up(F.col("_s"), F.col("comment_count"), 2).alias("score"), "comment_count",
        mean_half_up(F.lit(100) * F.col("_pos"), F.col("comment_count"), 2).alias("positive_ratio"))
    by_aspect = [c for c in counts.columns if c.startswith("cnt:")]
    each = F.array(*[F.struct(F.lit(c.removeprefix("cnt:")).alias("aspect_name"), F.col(_quoted(c)).alias("cnt")) for c in by_aspect]) \
        if by_aspect else F.array().cast("array<struct<aspect_name:string,cnt:bigint>>")
    words = counts.groupingSets([[*owner, "word", *s] for s in periods], *owner, "word", "y", "m").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(_quoted(c)).alias(c) for c in by_aspect]) \
        .select(*owner, "word", *period_keys, F.explode(each).alias("_a")).where("_a.cnt IS NOT NULL").select("*", "_a.*").drop("_a")
    return scored.join(top_keywords(words, [*own, "py", "pm"], k, sep), [*own, "py", "pm"], "left").select(
        *owner, F.col("y").alias("stat_year"), F.col("m").alias("stat_month"), "aspect_name", "score", "comment_count", "positive_ratio", "keywords")


def by_region(months: DataFrame, geography: DataFrame) -> DataFrame:
    """Monthly sums of attractions as those of their regions, see :func:`by_level`."""
    return by_level(months.join(geography, "scenic_id").drop("scenic_id"))


def by_level(months: DataFrame) -> DataFrame:
    """Monthly sums with ``city_id`` and ``province_id`` as those of each: ``level`` (city or province) and
    ``region_id`` instead. Where a region isn't known, that level is left out."""
    regions = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"{level}_id").cast("long").alias("region_id"))
                                  for level in ("city", "province")]))
    return months.select("*", regions.alias("_r")).where("_r.region_id IS NOT NULL").select("_r.*", "*") \
        .drop("_r", "city_id", "province_id")


def word_cloud_by_period(groups: DataFrame, occ: DataFrame, key: str = "comment",
                         periods: Sequence[Sequence[str]] = PERIOD_SETS) -> DataFrame:
    """The word cloud of each scenic_id by period. Reviews are reduced to months first."""
    return word_cloud_of_months(monthly_word_sums(groups, occ, key), ["scenic_id"], periods)


def aspect_scores_by_period(groups: DataFrame, tags: DataFrame, occ: DataFrame, k: int = 10,
                            sep: str = ",", key: str = "comment",
                            periods: Sequence[Sequence[str]] = PERIOD_SETS) -> DataFrame:
    """The aspect scores of each scenic_id by period. Reviews are reduced to months first."""
    scores = aspect_scores_of_months(*monthly_aspect_sums(groups, tags, occ, key), ["scenic_id"], k, sep, periods)
    types = {"score": "decimal(3,2)", "comment_count": "int", "positive_ratio": "decimal(5,2)"}
    return scores.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def with_p_sum(groups: DataFrame, scores: DataFrame, default: float | None = None,
               key: str = "comment") -> DataFrame:
    """Attach the per-text probability ``p`` to review groups as ``p_sum = n * p``
    (exact decimals). Texts without a score get ``default``, or are dropped when
    ``default`` is None."""
    joined = groups.join(scores.select(key, "p"), key, "left")
    p = F.col("p") if default is None else F.coalesce(F.col("p"), F.lit(default))
    if default is None:
        joined = joined.where(F.col("p").isNotNull())
    return joined.withColumn("p_sum", F.col("n") * p.cast(P_DECIMAL)).drop("p")

