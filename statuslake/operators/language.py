"""Language identification of status texts with a Spark ML model.

Features are hashed character 1-, 2- and 3-grams of the lower-cased text; the
classifier is multinomial naive Bayes, whose training is one distributed
aggregation of n-gram counts per language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statuslake.session import stored

LANGUAGES = ("pt", "en", "es", "ja", "ar")
UNDETERMINED = "und"
#: Distinct n-grams that a task counts before it sends them on.
HELD_GRAMS = 1_000_000


def normalized_text(text: Column) -> Column:
    """Lower-cased text with white space folded to one space and padded by spaces."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"\s+", " "), F.lit(" "))


def char_ngrams(chars: Column, sizes=(1, 2, 3)) -> Column:
    """Character n-grams of a normalized text, given as the array of its characters.

    Reading an array takes the same time at every position, so long texts cost no more per
    character than short ones.  ``chars`` must be a column reference (see :func:`with_grams`):
    an expression would be evaluated again for every position inside the lambda.
    """

    def grams(n: int) -> Column:
        first = F.slice(chars, F.lit(1), F.greatest(F.size(chars) - F.lit(n - 1), F.lit(1)))
        # a text shorter than n is its own and only n-gram
        after = lambda i: [F.coalesce(F.get(chars, i + k), F.lit("")) for k in range(1, n)]
        return F.transform(first, lambda c, i: F.concat(F.lit(f"{n}:"), c, *after(i)))

    return F.flatten(F.array(*[grams(n) for n in sizes]))


def with_grams(df: DataFrame, keep) -> DataFrame:
    """``keep`` columns plus the n-grams of ``text`` (normalized and split once per row)."""
    split = df.select(*keep, F.split(normalized_text(F.col("text")), "").alias("_chars"))
    return split.select(*keep, char_ngrams(F.col("_chars")).alias("grams"))


def gram_totals(labelled: DataFrame, sizes=(1, 2, 3)) -> DataFrame:
    """``lang, gram, n``: how often each character n-gram occurs in the texts of a language.

    The n-grams are those of :func:`char_ngrams`, of up to three characters.  Each task sends
    its own totals on, so the shuffle carries distinct n-grams only.
    """

    def codes_of(texts: list[str], n: int) -> np.ndarray:
        """The n-grams of some texts as numbers: 21 bits for each character, 0 for none."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(points))
        codes = points.copy()
        for k in range(1, n):
            codes[:-k] |= np.where(left[:-k] > k, points[k:], 0) << 21 * k
        # a text shorter than n is its own and only n-gram
        return codes[(left >= n) | (left == np.repeat(sizes, sizes))]

    def gram_of(code: int) -> str:
        return "".join(chr(point - 1) for k in range(3) if (point := code >> 21 * k & 0x1FFFFF))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(Counter)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                texts = defaultdict(list)
                for lang, text in zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns)):
                    texts[lang].append(text)
                for lang, own in texts.items():
                    for n in sizes:
                        grams, times = np.unique(codes_of(own, n), return_counts=True)
                        known = totals[lang, n]
                        for gram, more in zip(grams.tolist(), times.tolist()):
                            known[gram] += more
                if sum(map(len, totals.values())) > HELD_GRAMS:
                    yield from listed(totals)
                    totals.clear()
        yield from listed(totals)

    def listed(totals: dict[tuple[str, int], Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, n), own in totals.items():
            grams = [f"{n}:{gram_of(code)}" for code in own]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own)), pa.array(grams), pa.array(own.values(), pa.int64())], names=["lang", "gram", "n"])

    texts = labelled.select("lang", normalized_text(F.col("text")).alias("text"))
    return texts.mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.5) -> PipelineModel:
    """Fit a model on ``(text, lang)`` rows.

    The classifier learns from the number of texts and the n-gram totals of each language, which
    is all that naive Bayes takes from the single texts.
    """
    labelled = labelled.where("text is not null")
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(labelled)
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features)
    hashed = hashing.transform(gram_totals(labelled).select("lang", F.array("gram").alias("grams"), F.col("n").cast("double").alias("n")))
    totals = hashed.groupBy("lang").agg(Summarizer.sum(F.col("features"), F.col("n")).alias("features"), F.lit(1.0).alias("weight"))
    # one row has a language's totals; an empty one stands for its other texts
    empty = hashing.transform(labelled.groupBy("lang").agg((F.count("*") - 1.0).alias("weight")).withColumn("grams", F.expr("cast(array() as array<string>)")))
    data = stored(indexer.transform(totals.unionByName(empty.select("lang", "features", "weight"))), "totals")
    bayes = NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", smoothing=smoothing, modelType="multinomial")
    return PipelineModel([indexer, hashing, bayes.fit(data), IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)])


def predict(model: PipelineModel, df: DataFrame, keep=("id_str",)) -> DataFrame:
    """Predicted language ``lang`` for rows with ``text``."""
    scored = model.transform(with_grams(df, list(keep)).withColumn("lang", F.lit(LANGUAGES[0])))
    return scored.select(*keep, F.col("predicted").alias("lang"))


def holdout_accuracy(labelled: DataFrame, fraction: float = 0.8, seed: int = 11) -> float:
    """Accuracy on a random held-out part after training on ``fraction`` of ``labelled``."""
    train_part, test_part = labelled.randomSplit([fraction, 1 - fraction], seed)
    model = train(train_part)
    scored = predict(model, test_part.withColumnRenamed("lang", "truth"), keep=("truth",))
    ok, total = scored.agg(F.sum((F.col("lang") == F.col("truth")).cast("int")), F.count(F.lit(1))).first()
    return (ok or 0) / total if total else 1.0


def language_units(statuses: DataFrame, text: Column) -> DataFrame:
    """One row per distinct status id: ``id_str, text, lang``."""
    return (statuses.select("id_str", text.alias("text"), F.col("lang"))
            .groupBy("id_str").agg(F.max("text").alias("text"), F.max("lang").alias("lang")))


def fill_languages(units: DataFrame) -> DataFrame:
    """Predict a language for units whose language is missing or undetermined.

    Where no unit has a known language there is nothing to learn from, and no row comes back.
    """
    units = stored(units, "units")
    labelled = units.where(F.col("lang").isin(*LANGUAGES) & F.col("text").isNotNull())
    unlabelled = units.where((F.col("lang").isNull() | (F.col("lang") == UNDETERMINED)) & F.col("text").isNotNull())
    if labelled.isEmpty():
        return unlabelled.select("id_str", "lang").limit(0)
    return predict(train(labelled), unlabelled)
