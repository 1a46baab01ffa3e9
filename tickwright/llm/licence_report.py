"""Count documents and words per source and licence.

A document names a licence if the terms of its notice follow each other anywhere in the text.
Terms are runs of letters and digits, with A to Z in lower case, so what stands between them, line
breaks included, doesn't matter.  Words are runs of characters without white space.

A null text has no words and names no licence; a null source is a source of its own.  Repeated
rows each count, and an empty table gives an empty report.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOTICES = {
    "MIT": "MIT License",
    "Apache-2.0": "Apache License, Version 2.0",
    "GPL-3.0": "GNU General Public License, version 3",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "reserved": "All rights reserved",
}
NONE = "none"
# White space and what counts as letter and digit are Unicode's.
BETWEEN_TERMS, WORD = r"[^\p{L}\p{Nd}]+", r"(?U)\S+"


def spaced_terms(text: Column) -> Column:
    """A text's terms with one blank on either side of each."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.concat(F.lit(" "), F.regexp_replace(lower, BETWEEN_TERMS, " "), F.lit(" "))


def words_per_licence(documents: DataFrame, notices: dict[str, str], source: str = "source", text: str = "text") -> DataFrame:
    """One row per source and licence (source, licence, documents, words); several licences are joined by AND."""
    named = [F.when(F.contains("terms", F.regexp_replace(spaced_terms(F.lit(notice)), " +", " ")), F.lit(licence))
             for licence, notice in sorted(notices.items())]
    licence = F.concat_ws(" AND ", *named)  # leaves out nulls
    return (documents.select(F.col(source).alias("source"), spaced_terms(F.col(text)).alias("terms"),
                             F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).alias("words"))
            .select("source", F.when(licence == "", F.lit(NONE)).otherwise(licence).alias("licence"), "words")
            .groupBy("source", "licence").agg(F.count("*").alias("documents"), F.sum("words").cast("long").alias("words")))
