"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder of the tables) and returns a DataFrame that is written
before the next one reads it. All but the last return documents: quality rules and toxicity leave
out those they reject, near duplicates leave one document of each group, and secrets are replaced
in the texts. The last returns the token ids of every document with their places in sequences.

Rows that share an id are one document, which stays if any of its texts does. Rows without an id
get a negative one made from their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import minhash_forest, packing, quality_rules, secrets, toxicity
from vigil.llm.language_id import learning_rows
from vigil.llm.storage import stored
from vigil.sources.tables import read_table


def identified(docs: DataFrame) -> DataFrame:
    made = -F.shiftrightunsigned(F.xxhash64(F.lit("document"), "text"), 1) - 1
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """Each text of an id once; only ids that repeat have their texts compared."""
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(again).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    docs = identified(docs)
    return _only(docs, quality_rules.judge(docs, read_table(spark, base_dir, "labels")).where("kept"))


def keep_civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    docs = identified(docs)
    model = toxicity.learn(docs.where(learning_rows()), read_table(spark, base_dir, "labels"))
    return _only(docs, toxicity.score(docs, model).where(F.col("score") < toxicity.THRESHOLD))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    docs = identified(docs)
    return _only(_without_repeated_rows(docs), minhash_forest.near_duplicates(docs).where("kept"))


def replace_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    docs = identified(docs)
    path = F.concat_ws("/", "source", "lang")
    clean = secrets.redact(docs, secrets.scan(docs.select("doc_id", "text", path.alias("path"))))
    return clean.withColumn("n_chars", F.length("text")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    pieces = packing.token_pieces(identified(docs), packing.word_tokenizer_file())
    return packing.pack(stored(pieces, "token-pieces"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
