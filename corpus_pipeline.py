"""From raw documents to packed training sequences, one stage after the other.

Each stage takes all documents that the one before it kept and returns the
documents it keeps, with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.llm import exact_dedup, language_id, mixing, packing, simhash_dedup
from rnaspark.llm.queries import DOCUMENTS, read_tokenizer
from rnaspark.session import temporary_tables, work_path
from rnaspark.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the documents has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, as they hold no letters,
    and fills in the language where it is missing."""
    names, vectors = language_id.learn_languages(docs)
    found = language_id.language_column(F.col("text"), names, vectors)["lang"]
    name = free_name(docs, "found_language")
    lang = F.coalesce("lang", name).alias("lang")
    marked = docs.select("*", found.alias(name)).where(F.col(name) != language_id.UNDETERMINED)
    return marked.select(*[lang if c == "lang" else c for c in docs.columns])


def with_place(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that names each row by its file and number.

    Stages decide on narrow rows and fetch the texts again by this name, so no
    text is copied while duplicates are sought. It holds for documents read
    from a table, as stages get them, and tells repeated rows apart.
    """
    name = free_name(docs, "place")
    return docs.withColumn(name, F.struct(F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index")), name


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text, the one with the smallest id."""
    placed, place = with_place(docs)
    kept = exact_dedup.exact_duplicates(placed, carry=(place,)).where("kept").select(f"row.{place}")
    return placed.join(kept, place, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of close SimHashes, the one with the smallest id."""
    placed, place = with_place(docs)
    kept = simhash_dedup.near_duplicates(placed, shingle_words=3, radius=3, carry=(place,)).where("kept").select(f"row.{place}")
    return placed.join(kept, place, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources as documents: repeated, cut or left out as it takes them."""
    placed, place = with_place(docs)
    taken = mixing.taken_spans(*mixing.mix_sources(placed, carry=(place,))).select(f"row.{place}", F.struct("whole", "spans").alias("cut"))
    text = mixing.cut_text(F.col("d.text"), F.col("t.cut"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return (placed.alias("d").join(taken.alias("t"), F.col(f"d.{place}") == F.col(f"t.{place}"))
            .select(*[new.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns]))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048."""
    return packing.pack_documents(docs, read_tokenizer())


STAGES = [("language_id", keep_known_languages), ("exact_dedup", drop_exact_copies), ("near_dedup", drop_near_copies),
          ("source_mix", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages on ``documents``; each result is written and read again.
    Tables that a stage wrote on its way are deleted once its result is there."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    for name, stage in STAGES:
        path = work_path(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
