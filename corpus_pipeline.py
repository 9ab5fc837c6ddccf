"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept, and the folder of
the input tables. All but the last return the columns of ``documents``. Stages are
written and read again, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clicklake.llm.language import identify_language, learned_profiles
from clicklake.llm.mixing import mix_sources
from clicklake.llm.near_copies import near_copies
from clicklake.llm.packing import packed_sequences
from clicklake.llm.passages import cut_repeats
from clicklake.session import new_run_dir
from clicklake.sources.tables import read_table

#: Likeness to a language from which it overrules the one that a text is filed under.
CLEAR = 0.7


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart whose ``doc_id`` is NULL or shared by other texts; it is never NULL.

    Keys are ordered like ids, those without an id last. Only rows with equal id and text
    have equal keys.
    """
    doc_id = F.col("doc_id")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        doc_id = F.lpad((doc_id.cast("decimal(20,0)") + F.lit(2**63 - 1)).cast("string"), 20, "0")
    return F.concat(F.coalesce(doc_id.cast("string"), F.lit("~")), F.lit(" "), F.md5(F.coalesce("text", F.lit(""))))


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the language that they are filed under; those without text or letters go.

    A text that is clearly in another language than its ``lang`` goes too. A missing ``lang`` is filled in, with ``und`` when no document tells its language.
    """
    found = identify_language(docs.where(F.col("text").rlike(r"\p{L}")), learned_profiles(docs))
    misfiled = (F.col("lang") != F.col("_language.lang_pred")) & (F.col("_language.score") >= CLEAR)
    lang = F.coalesce("lang", "_language.lang_pred").alias("lang")
    return found.where(~F.coalesce(misfiled, F.lit(False))).select(*(lang if c == "lang" else F.col(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once; one without id only if none has any."""
    keyed = docs.withColumn("_key", _row_key(docs))
    groups = near_copies(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand earlier; those with nothing else go."""
    keyed = docs.withColumns({"_own_id": F.col("doc_id"), "doc_id": _row_key(docs)})
    cut = cut_repeats(keyed).where("_cut.n_removed = 0 or _cut.n_removed < _cut.n_words")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    changed = {"n_chars": length, "doc_id": F.col("_own_id")}
    return cut.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def copy_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, which may be never."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies").cast("int")))
    return mix_sources(docs).withColumn("_copy", copies).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences: token ids of every piece of a document, with their place."""
    return packed_sequences(docs)


STAGES = [
    ("language", keep_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", copy_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
