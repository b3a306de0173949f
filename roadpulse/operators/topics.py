"""Topic clustering of normalised descriptions with MLlib.

Words and adjacent word pairs (English stop words removed) → counts over a
300-term vocabulary (terms in at least 2 texts) → TF-IDF → unit length →
PCA to 20 dimensions → k-means with 6 clusters (seed 42).  Each topic is
labelled by its five terms of highest mean TF-IDF weight.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, PCA, CountVectorizer, NGram, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def topics(texts: DataFrame, k: int = 6, vocab: int = 300, min_df: int = 2, dims: int = 20,
           seed: int = 42, top_terms: int = 5) -> DataFrame:
    """texts: incident_id, desc_normalized.  Returns incident_id, topic, topic_label.

    Empty texts, and all texts when fewer than ``k`` have words, are in topic -1.
    When no term occurs in ``min_df`` texts there is nothing to tell texts apart
    by: those with words are all in topic 0.  Neither has a label.
    """
    spark = texts.sparkSession
    toks = texts.select("incident_id", "desc_normalized",
                        F.when(F.col("desc_normalized") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("desc_normalized", " ")).alias("words"))
    nonempty = toks.filter(F.size("words") > 0)
    n_docs = nonempty.count()
    if n_docs < k:
        return toks.select("incident_id", F.lit(-1).alias("topic"), F.lit(None).cast("string").alias("topic_label"))
    prep = Pipeline(stages=[
        StopWordsRemover(inputCol="words", outputCol="clean"),
        NGram(n=2, inputCol="clean", outputCol="pairs"),
    ]).fit(nonempty)
    terms = prep.transform(nonempty).withColumn("terms", F.concat("clean", "pairs"))
    shared = terms.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("term").alias("n"))
    if shared.filter(F.col("n") >= min_df).isEmpty():
        return toks.select("incident_id", F.when(F.size("words") > 0, 0).otherwise(-1).alias("topic"), F.lit(None).cast("string").alias("topic_label"))
    counter = CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=vocab, minDF=float(min_df)).fit(terms)
    model = Pipeline(stages=[
        counter,
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="unit", p=2.0),
        PCA(k=min(dims, len(counter.vocabulary)), inputCol="unit", outputCol="reduced"),
        KMeans(k=k, seed=seed, featuresCol="reduced", predictionCol="topic"),
    ]).fit(terms)
    scored = model.transform(terms).select("incident_id", "topic", vector_to_array("unit").alias("w")).cache()
    vocab_terms = model.stages[0].vocabulary
    # Every (topic, term) cell: k x vocabulary rows, both bounded by parameters.
    grid = spark.createDataFrame([(t, i, term) for t in range(k) for i, term in enumerate(vocab_terms)],
                                 "topic int, pos int, term string")
    sizes = scored.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    sums = (scored.select("topic", F.posexplode("w").alias("pos", "x")).filter(F.col("x") != 0)
            .groupBy("topic", "pos").agg(F.sum("x").alias("_s")))
    weights = (F.broadcast(grid).join(sizes, "topic").join(sums, ["topic", "pos"], "left")
               .withColumn("mean_w", F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("_n")))
    w = Window.partitionBy("topic").orderBy(F.desc("mean_w"), "term")
    labels = (weights.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_terms)
              .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("_r", "term"))).alias("_l"))
              .select("topic", F.concat_ws(" | ", F.transform("_l", lambda s: s["term"])).alias("topic_label")))
    out = toks.select("incident_id").join(scored.select("incident_id", "topic"), "incident_id", "left")
    out = out.withColumn("topic", F.coalesce(F.col("topic"), F.lit(-1)).cast("int"))
    return out.join(labels, "topic", "left").select("incident_id", "topic", "topic_label")
