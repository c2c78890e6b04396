"""Suggesting the cited rule paragraph from a citation's narrative (Spark ML).

Training rows are citations whose normalised code is described by the rule lookup; the
label is that paragraph key. Text goes through a tokenizer, stop-word removal, hashed term
frequencies and IDF into a multinomial naive Bayes model, which trains with one distributed
aggregation per label. Citations whose code is missing or finds no rule are scored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.session import scratch_path

NUM_FEATURES = 1 << 12


def labelled_citations(violation: DataFrame, narratives: DataFrame, lookup: DataFrame) -> DataFrame:
    """(activity_nr, citation_id, standard, standard_paragraph, line_text, matched) per citation
    that has a narrative; ``matched`` tells whether the code's key is in the lookup."""
    from regwatch.operators.rules import with_rule_key

    cited = with_rule_key(violation.where(F.col("citation_id").isNotNull())).groupBy("activity_nr", "citation_id").agg(
        F.min("standard").alias("standard"), F.min("standard_paragraph").alias("standard_paragraph")
    )
    known = lookup.select("standard_paragraph", F.lit(True).alias("matched"))
    return cited.join(narratives.select("activity_nr", "citation_id", "line_text"), ["activity_nr", "citation_id"]).join(
        known, "standard_paragraph", "left"
    ).withColumn("matched", F.coalesce("matched", F.lit(False)))


def term_frequencies() -> PipelineModel:
    """Narrative text to vectors of hashed term frequencies."""
    return PipelineModel(stages=[
        RegexTokenizer(inputCol="line_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
    ])


def train_and_score(citations: DataFrame, holdout: float = 0.2, seed: int = 7):
    """Fit on matched citations, report held-out accuracy, score the unmatched ones.

    Returns ``(scored, accuracy)``: scored rows are (activity_nr, citation_id, standard,
    suggested_paragraph, confidence); accuracy is measured on the held-out share, which a hash of the
    citation's key picks. Every step reads the citations, so they are stored once, as vectors.
    """
    spark = citations.sparkSession
    path = scratch_path(spark, "citation-vectors")
    chance = F.pmod(F.xxhash64("activity_nr", "citation_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    term_frequencies().transform(citations).select(
        "activity_nr", "citation_id", "standard", "standard_paragraph", "matched", "tf", (chance < holdout).alias("held_out"),
    ).write.parquet(f"{path}/rows")
    citations = spark.read.parquet(f"{path}/rows")
    training = citations.where(F.col("matched"))
    fit_rows, test_rows = training.where(~F.col("held_out")), training.where("held_out")
    features = IDF(inputCol="tf", outputCol="features").fit(fit_rows)
    indexer = StringIndexer(inputCol="standard_paragraph", outputCol="label", handleInvalid="skip").fit(fit_rows)
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0).fit(
        indexer.transform(features.transform(fit_rows))
    )
    tested = model.transform(indexer.transform(features.transform(test_rows)))
    accuracy_row = tested.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    accuracy = accuracy_row["a"] if accuracy_row is not None else None
    to_text = IndexToString(inputCol="prediction", outputCol="suggested_paragraph", labels=indexer.labels)
    todo = citations.where(~F.col("matched"))
    scored = to_text.transform(model.transform(features.transform(todo))).select(
        "activity_nr", "citation_id", "standard", "suggested_paragraph",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    return scored, accuracy
