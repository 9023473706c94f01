"""Toxicity scores: boosted trees over a few dense text features, then calibration.

The features are densities of two lexicons (common insults, and word beginnings
that labelled texts show to be frequent in toxic ones), insults close to a
second-person word, capitals, exclamation, and words whose letters are masked by
digits or signs.  The trees' output goes through an isotonic regression fitted
on rows the trees have not seen, so a score reads as a probability.

Only the text enters a score; ids, sources and languages do not.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.llm.steps import Steps
from lakepipe.session import work_dir

# Insults and slurs on a person's worth in English, French, German and Spanish.
INSULTS = """
    bastard bastards bitch clown clowns coward cretin crap creep damn degenerate disgusting dumb
    dumbass filth filthy fool fools freak garbage hate hateful idiot idiotic idiots imbecile jerk
    liar loser losers lowlife maggot moron moronic morons parasite pathetic pig pigs rat repulsive
    retard scum scumbag shit shut sick stupid subhuman trash ugly useless vermin vile worthless
    abruti abrutie connard connasse crétin débile dégoûtant imbécile merde minable ordure pourri salaud
    arschloch abschaum blödmann dummkopf dreck idioten miststück trottel versager widerlich wertlos
    asqueroso basura cabrón cerdo escoria estúpido idiota imbécil inútil mierda patético payaso
""".split()

SECOND_PERSON = """
    you your yours yourself u ur tu te toi ton ta tes vous votre vos
    du dich dir dein deine ihr euch euer tú ti tus usted ustedes vosotros
""".split()

# Labelled rows used for fitting at most; more are thinned by a hash of their id.
MOST_FITTING_ROWS = 200_000

# Labelled texts read at most to learn word beginnings, and how these are chosen.
MOST_LEXICON_ROWS = 20_000
STEM_LETTERS = 5
LEAST_STEM_SHARE = 0.02  # of toxic texts
LEAST_STEM_LIFT = 6.0
MOST_STEMS = 100

FEATURES = ("insult_count", "insult_rate", "stem_rate", "aimed_rate", "capital_rate", "exclamation_rate",
            "masked_rate", "log_words")


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id; these never take part in learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def _labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """``doc_id, text, toxic`` of about ``most_rows`` labelled documents at most, none held out.

    The draw is by id and cuts both tables before they are joined.
    """
    known = labels.where("toxic IS NOT NULL").where(~is_held_out(F.col("doc_id")))
    share = min(1.0, most_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit("labelled"), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)
    return docs.select("doc_id", "text").where(drawn).join(
        known.where(drawn).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")


def learn_stems(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_LEXICON_ROWS) -> list[str]:
    """Word beginnings that are much more frequent in toxic texts than in others.

    Counts the first letters of longer words in a sample of the labelled texts.  The
    result has at most ``MOST_STEMS`` entries, strongest first.
    """
    texts = _labelled_texts(docs, labels, most_rows)
    words = F.split(F.lower("text"), r"\P{L}+")
    stems = (texts.select("doc_id", "toxic", F.explode(F.filter(
        words, lambda word: F.length(word) >= STEM_LETTERS)).alias("word"))
        .groupBy("doc_id", "toxic", F.substring("word", 1, STEM_LETTERS).alias("stem"))
        .agg(F.count("*").alias("n")))
    counts = stems.groupBy("stem").agg(
        F.sum(F.col("toxic") * F.col("n")).alias("bad"), F.sum("toxic").alias("bad_texts"),
        F.sum((1 - F.col("toxic")) * F.col("n")).alias("good"))
    totals = stems.agg(F.sum(F.col("toxic") * F.col("n")).alias("all_bad"),
                       F.sum((1 - F.col("toxic")) * F.col("n")).alias("all_good"),
                       F.count_distinct(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("all_texts"))
    lift = (F.col("bad") / F.col("all_bad")) / ((F.col("good") + 1) / F.col("all_good"))
    chosen = (counts.where("bad_texts > 1").join(F.broadcast(totals), F.lit(True))
              .where((lift >= LEAST_STEM_LIFT)
                     & (F.col("bad_texts") >= LEAST_STEM_SHARE * F.col("all_texts")))
              .orderBy(F.desc("bad"), "stem").limit(MOST_STEMS))
    return [row["stem"] for row in chosen.select("stem").collect()]


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words that reads their shared beginnings once, longest match first."""
    rests: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        rests.setdefault(word[:1], []).append(word[1:])
    ends = "" in rests
    branches = [letter + _one_of(rest) for letter, rest in rests.items() if letter]
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)}){'?' if ends else ''}" if ends or len(branches) > 1 else branches[0]


def text_features(text: Column, stems: list[str]) -> list[Column]:
    """Feature columns of a whole text; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lowered, insult, person = F.lower(text), _one_of(INSULTS), _one_of(SECOND_PERSON)
    begun = F.regexp_count(lowered, F.lit(rf"(?<!\p{{L}}){_one_of(stems)}")) if stems else F.lit(0)
    near = r"\P{L}+(?:\p{L}+\P{L}+){0,4}?"
    count = F.regexp_count(lowered, F.lit(rf"(?<!\p{{L}}){insult}(?!\p{{L}})"))
    aimed = F.regexp_count(lowered, F.lit(
        rf"(?<!\p{{L}})(?:{person}{near}{insult}|{insult}{near}{person})(?!\p{{L}})"))
    words = F.greatest(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))
    chars = F.greatest(F.length(text), F.lit(1))
    masked = F.regexp_count(text, F.lit(
        r"[0-9@$*!](?<=\p{L}[0-9@$*!])[0-9@$*!]*(?=\p{L})"))
    values = (count, count / words, begun / words, F.when(count > 0, aimed / words).otherwise(0.0),
              F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
              F.regexp_count(text, F.lit("[!?]")) / words, masked / words, F.log1p(words))
    return [value.cast("double").alias(name) for name, value in zip(FEATURES, values)]


def fit_scorer(features: DataFrame, labels: DataFrame,
               most_rows: int = MOST_FITTING_ROWS) -> PipelineModel | None:
    """Fit trees and calibration on ``features`` (with ``doc_id``) and ``labels`` (``toxic``).

    Four in five of the labelled rows grow the trees, the rest calibrate them.
    Without both classes among them there is nothing to learn, and the result is None.
    """
    spark = features.sparkSession
    known = (features.join(labels.where("toxic IS NOT NULL").select(
        F.col("doc_id").alias("of"), F.col("toxic").cast("double").alias("toxic")),
        F.col("doc_id") == F.col("of")).drop("of").where(~is_held_out(F.col("doc_id"))))
    path = work_dir(spark, "toxicity-labels")
    known.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))).write.parquet(path)
    known = spark.read.parquet(path)
    rows, classes = known.agg(F.count("*"), F.count_distinct("toxic")).first()
    if classes < 2:
        return None
    if rows > most_rows:
        known = known.where(F.col("draw") < int(1_000_000 * most_rows / rows))
    calibrating = F.col("draw") % 5 == 0
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(
        assembler.transform(known.where(~calibrating)))
    model = PipelineModel([assembler, trees])
    steps = IsotonicRegression(labelCol="toxic", featuresCol="raw_score", predictionCol="score").fit(
        _raw_scores(model, known.where(calibrating)))
    return PipelineModel([assembler, trees, steps])


def _raw_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    return (model.transform(features)
            .withColumn("raw_score", F.get(vector_to_array("probability"), F.lit(1)))
            .drop("features", "rawPrediction", "probability", "prediction"))


def add_scores(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); without a model all score 0."""
    if model is None:
        scored = features.withColumn("score", F.lit(0.0))
    else:
        *first, steps = model.stages
        scored = steps.transform(_raw_scores(PipelineModel(first), features)).drop("raw_score")
    scored = scored.withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _written_features(docs: DataFrame, stems: list[str]) -> DataFrame:
    return Steps(docs.sparkSession).write(
        docs.select("doc_id", *text_features(docs["text"], stems)), "toxicity-features")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    features = _written_features(docs, learn_stems(docs, labels))
    return add_scores(features, fit_scorer(features, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    stems = learn_stems(docs, labels)
    fitting = _labelled_texts(docs, labels, MOST_FITTING_ROWS)
    model = fit_scorer(_written_features(fitting, stems), labels)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                       *text_features(docs["text"], stems))
    return add_scores(rows, model).where("predicted = 0").select("document.*")
