"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowform.sources.workspace import run_folder

#: ASCII white space, as a regular expression; everything between is a word.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor costs no more than
    the steps since, and the rows are computed once however often they are used.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def text_key(row_id: Column, text: Column) -> Column:
    """A key that tells rows apart when ids repeat or are missing; rows equal in both share it."""
    return F.struct(row_id.alias("id"), F.xxhash64(text).alias("content"))
