"""Find secrets in documents, with a random forest that tells them from other long strings.

Every long string with a digit is a candidate.  The forest sees its length, how often it changes
between kinds of characters, how much of it common words cover, and whether the path and the words next
to it speak of secrets or of examples.  It learns from findings that someone has labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 16
# A long string with what is before it in its word.  Each match begins where the last one ended, so a long tail is read once.
NEAREST = r"\G(?s).*?[A-Za-z0-9+/_=-]{%d,}+[\"']?" % LEAST_LENGTH
NEIGHBOURS = 2  # words before a candidate that count
STRING = "[A-Za-z0-9+/_=-]{%d,}" % LEAST_LENGTH
COMMON_WORDS = (  # of names and paths, which secrets hold only by chance
    "account|address|admin|application|base|build|cache|class|client|code|config|content|data|date|default|document|error|event|file|"
    "function|group|image|index|input|item|list|local|main|message|method|model|module|name|number|object|order|output|page|path|process|"
    "project|query|report|request|response|result|server|service|session|source|status|string|system|table|test|text|time|type|user|value|version"
)
SECRET_WORDS = "(?i)secret|token|passw|pwd|api.?key|private|credential|auth"
EXAMPLE_WORDS = "(?i)example|sample|dummy|placeholder|test|fixture|mock|hash|checksum|commit"
TREES, DEPTH = 20, 6

FEATURES = ["length", "changes", "digits", "variety", "covered", "secret_word", "example_word", "assigned", "quoted", "example_path"]


def candidates(documents: DataFrame, path: str) -> DataFrame:
    """One row per candidate: doc_id, path, position (of its blank-separated word, from 0), part, before and word.

    A word can hold several long strings, as in URLs and minified JSON.  Each is a candidate of its own: ``part`` counts
    them from 0, ``word`` is the part of the word that ends with it, and ``before`` the part or the words before that.
    ``path`` names the column that says where a document is from.
    """
    words = F.split("text", r"\s+")
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(F.get("words", i)) >= LEAST_LENGTH) & F.get("words", i).rlike("[0-9]") & F.get("words", i).rlike(STRING))
    before = F.array_join(F.slice("words", F.greatest(F.col("position") + 1 - NEIGHBOURS, F.lit(1)), F.least(F.col("position"), F.lit(NEIGHBOURS))), " ")
    return (
        documents.where(F.col("text").rlike(STRING)).select("doc_id", F.col(path).cast("string").alias("path"), words.alias("words"))
        .select("doc_id", "path", "words", F.explode(places).alias("position"))
        .select("doc_id", "path", "position", before.alias("before"), F.regexp_extract_all(F.get("words", F.col("position")), F.lit(NEAREST), F.lit(0)).alias("parts"))
        .select("doc_id", "path", "position", "before", "parts", F.posexplode("parts").alias("part", "word"))
        .where(F.regexp_extract("word", STRING, 0).rlike("[0-9]"))
        .select("doc_id", "path", "position", "part", F.when(F.col("part") == 0, F.col("before")).otherwise(F.get("parts", F.col("part") - 1)).alias("before"), "word")
    )


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (path, before, word) with the string itself and what the forest sees of it."""
    string = F.regexp_extract("word", STRING, 0)
    size = F.length("string")
    share = lambda pattern: F.try_divide(F.length(F.regexp_replace("string", pattern, "")), size)
    flag = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")
    around: Column = F.concat_ws(" ", "before", "word")
    change = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    features = {
        "length": size, "changes": F.try_divide(F.regexp_count("string", F.lit(change)), size), "digits": share("[^0-9]"),
        "variety": F.try_divide(F.size(F.array_distinct(F.split("string", ""))), size), "covered": 1 - share(f"(?i){COMMON_WORDS}"),
        "secret_word": flag(around, SECRET_WORDS), "example_word": flag(F.col("before"), EXAMPLE_WORDS),
        "assigned": flag(around, r"[=:]\s*[\"']?" + STRING), "quoted": flag(F.col("word"), "[\"']" + STRING),
        "example_path": flag(F.col("path"), EXAMPLE_WORDS),
    }
    return findings.withColumn("string", string).withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in features.items()})


def train(findings: DataFrame, most: int = 20_000) -> RandomForestClassificationModel | None:
    """Learn from labelled findings: path, before, word and is_secret (0 or 1), of which up to ``most`` are used; None without any."""
    order = F.xxhash64("path", "before", "word")
    drawn = findings.where(F.col("is_secret").isNotNull()).orderBy(order).limit(most)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(drawn))
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=7)
    return forest.fit(rows.select("features", F.col("is_secret").cast("double").alias("is_secret")))


def find_secrets(documents: DataFrame, findings: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: doc_id, position, part, string, score (probability of a secret) and is_secret (score of 0.5 or more).

    Documents without candidates, null and empty texts among them, have no rows.  Without labelled findings every score is 0.5.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(candidates(documents, path)))
    forest = train(findings)
    scored = rows if forest is None else forest.transform(rows)
    # a forest that has seen only harmless strings knows no second class
    score = F.lit(0.5) if forest is None else F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("doc_id", "position", "part", "string", score.alias("score"), (score >= 0.5).alias("is_secret"))
