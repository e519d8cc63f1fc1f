"""Turn raw documents into token ids for training, in five stages.

Toxic documents go, one document of each group of near copies stays, secrets are
masked, sources are mixed to their target weights by repeating or leaving out
documents, and the texts are encoded. Each stage reads what the one before it
wrote, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.llm import byte_bpe, mixing, secret_scan, similar_texts, toxicity
from studypay.llm.batches import read_table, text_column
from studypay.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5, by a model trained on the stored labels."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~toxicity.held_out()))
    shared = spark.sparkContext.broadcast(model)
    score = text_column(lambda: shared.value.scorer(), "double")
    return docs.where(score(F.col("text").cast("string")) < 0.5)


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where the table has a column so named."""
    taken = {c.lower() for c in docs.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows without an id stay. Rows that share an id are repeats only where the text is equal too.
    """
    content, own, doc = unused(docs, "_content", "_own", "_doc")
    groups = similar_texts.row_groups(docs)
    copies = groups.where("first != struct(id, content)").select(F.col("id").alias(doc), F.col("content").alias(content)).distinct()
    marked = docs.withColumn(content, similar_texts.content("text")).withColumn(doc, F.col("doc_id"))
    kept = marked.join(copies, [doc, content], "left_anti")
    # A row without an id is no other row's repeat.
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn(own, alone).dropDuplicates([doc, content, own]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with the values of secrets masked and their lengths counted anew."""
    mask = text_column(lambda: lambda texts: [secret_scan.mask(t) for t in texts], "string")
    masked = docs.withColumn("text", F.when(F.col("text").isNotNull(), mask(F.col("text").cast("string"))))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source comes near its target number of words."""
    doc, copies, copy = unused(docs, "_doc", "_copies", "_copy")
    planned = mixing.plan_copies(docs).groupBy(F.col("doc_id").alias(doc)).agg(F.max("copies").alias(copies))
    taken = docs.join(planned, F.col("doc_id").eqNullSafe(F.col(doc))).where(F.col(copies) > 0)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, repeats included."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; every stage's result is written before the next one starts."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
