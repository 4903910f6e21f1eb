"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """row content salt size score kept position positions slot bucket count
    text_sha256""".split()
)


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing trailing columns with nulls."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def words(
    count: int, seed: int, syllables: str = "ka lo mi ne su ta ri po du fe"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def make_prose(count: int, seed: int, **kwargs) -> str:
    return " ".join(words(count, seed, **kwargs)).capitalize() + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_python_operators(df: DataFrame) -> list[str]:
    return re.findall(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
