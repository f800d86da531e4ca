"""From raw documents to training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), applies one operator to all rows
that the step before kept, and returns rows with the columns of the documents table, whatever their names; the
last returns the pieces of the packed sequences with their token ids.  Rows with a null text or without words are
rejected by the first step, and an empty table gives no pieces.  Between steps the rows are written as Parquet and
read again, so a lost executor never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.mixing import mix_sources, training_order
from intakeflow.llm.packing import pack_documents
from intakeflow.llm.passages import remove_repeats
from intakeflow.llm.quality import apply_quality_rules
from intakeflow.llm.simhash import keep_one_of_each
from intakeflow.llm.tokens import WORD_TOKENIZER, tokenizer_file
from intakeflow.session import new_work_dir
from intakeflow.sources.tables import read_table


READ = ("doc_id", "text", "source")  # columns that the stages work on


def nest_others(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads nested in one, so that none has the name of a stage's own."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in READ]
    return docs.select(*READ, F.struct(F.lit(True).alias(""), *others).alias("other columns"))


def like_documents(rows: DataFrame, docs: DataFrame, new_text: bool = False) -> DataFrame:
    """``rows`` with the columns of ``docs``; a new text's length is brought up to date."""
    columns = {name: F.col(name) if name in READ else F.col(f"`other columns`.`{name}`") for name in docs.columns}
    if new_text and "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def in_written_order(docs: DataFrame) -> DataFrame:
    """Rows read from Parquet files in the order of the write; a plain scan deals files to tasks by size."""
    file = F.col("_metadata.file_path")  # numbered, with more digits from the 100,000th file on
    return docs.orderBy(F.length(file), file, "_metadata.row_index")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the repetition rules reject."""
    return like_documents(apply_quality_rules(nest_others(docs)).filter("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return like_documents(keep_one_of_each(nest_others(docs)), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat from earlier documents."""
    return like_documents(remove_repeats(nest_others(docs)), docs, new_text=True)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share, in training order; a document that is used twice has two rows."""
    return like_documents(training_order(mix_sources(nest_others(docs))), docs, new_text=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents, in the order in which they were written, into token sequences."""
    return pack_documents(in_written_order(docs), tokenizer_file(WORD_TOKENIZER), with_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last one's rows."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
