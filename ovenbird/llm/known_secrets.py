"""Label findings by the formats of well-known secrets, for the secret scan to learn from where nobody has labelled any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.llm import secrets

SECRET = (
    "[\"'][0-9a-fA-F]{40}[\"']|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|eyJ[0-9A-Za-z_-]{10,}"
    "|(?i:password|passwd|secret|token|api_?key)=[0-9A-Za-z+/_-]{16,}"
)
HARMLESS = "^[^0-9A-Za-z]*(?:[0-9]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9T_-]*)[^0-9A-Za-z]*$"  # numbers, UUIDs, times


def labelled(documents: DataFrame) -> DataFrame:
    """Candidates of a third of the documents; known formats of secrets and of harmless strings are labelled, others are not."""
    third = documents.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0)
    is_secret = F.when(F.col("word").rlike(SECRET), 1).when(F.col("word").rlike(HARMLESS), 0)
    return secrets.candidates(third, "source").withColumn("is_secret", is_secret)
