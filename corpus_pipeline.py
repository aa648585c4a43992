"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.  Between stages the
documents are written as Parquet, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.copies import find_copies, normalized
from emporium.llm.credentials import find_secrets, redact, word_ranks
from emporium.llm.language import UNKNOWN, identify, learn_profiles
from emporium.llm.packing import pack
from emporium.llm.shared import near_duplicates, text_key
from emporium.llm.texts import free_name, read_table, tokenizer_file
from emporium.session import work_folder

# Near duplicates share this percentage of their runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that lack it, and drop those in none: without text or letters."""
    found = free_name(docs, "found")
    marked = docs.withColumn(found, identify(F.col("text"), learn_profiles(docs))).where(F.col(found)["letters"])
    guessed = F.nullif(F.col(found)["lang"], F.lit(UNKNOWN))
    return marked.withColumn("lang", F.coalesce("lang", guessed)).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space at most."""
    folder = work_folder(spark, "kept")
    found = find_copies(docs).where("kept").groupBy(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    found.agg(F.count("*").alias("times")).write.parquet(f"{folder}/rows")
    kept = spark.read.parquet(f"{folder}/rows")
    text = docs["text"].cast("string")
    same = F.sha2(normalized(text), 256)

    def rows(which: str) -> DataFrame:
        return docs.join(kept.where(which), docs["doc_id"].eqNullSafe(kept["kept_id"]) & (same == kept["kept_text"]), "left_semi")

    if kept.where("times > 1").isEmpty():
        return rows("times = 1")
    # Rows that repeat both id and text, such as a shard loaded twice: the longest text stays.
    repeated = rows("times > 1").groupBy(docs["doc_id"], same).agg(F.max_by(F.struct("*"), F.struct(F.char_length(text), text)).alias("row"))
    return rows("times = 1").union(repeated.select("row.*"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs, NEAR_WORDS, NEAR_PERCENT)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_text"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (text_key(docs["text"]) == dropped["dropped_text"]), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; other texts stay as they are."""
    found = free_name(docs, "found")
    marked = docs.withColumn(found, find_secrets(F.col("text"), word_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))["spans"])
    marked = marked.withColumn("text", redact(F.col("text"), F.col(found)))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        marked = marked.withColumn("n_chars", F.when(F.size(found) > 0, length).otherwise(F.col("n_chars")))
    return marked.select(docs.columns)


def into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of equal length and cost."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", in_a_language),
    ("exact copies", without_copies),
    ("near duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("packing", into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
