"""Long unbroken texts take time in proportion to their length, and missing labels give defined results."""

import time

from ovenbird.llm import known_secrets, near_dedup, pseudonyms, quality, secrets, toxicity

SCHEMA = "doc_id long, text string, source string"
LABELS = "doc_id long, toxic int, quality int"


def test_long_words_end_soon(spark):
    rows = [(1, "x@" + "a1." * 10_000, "a"), (2, "key=0123456789abcdef0123 " + "k1:" * 350_000, "a"), (3, "0123456789abcdef" + "." * 1_000_000, "a"), (4, "1 " * 500_000, "a")]
    documents = spark.createDataFrame(rows, SCHEMA)
    start = time.time()
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymise(documents, "key").collect()} == {r[0]: r[1] for r in rows}
    assert secrets.with_features(secrets.candidates(documents, "source")).count() == 2
    assert time.time() - start < 60


def test_invalid_numbers_stay(spark):
    # numbers made up for the test: a time in milliseconds and a card with a wrong check digit
    documents = spark.createDataFrame([(1, "at 1767225600001 with 4111 1111 1111 1112", "a")], SCHEMA)
    row = pseudonyms.pseudonymise(documents, "key").first()
    assert (row.text, row.n_values) == ("at 1767225600001 with 4111 1111 1111 1112", 0)


def test_scores_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text", "a"), (2, None, "a"), (3, "token=0123456789abcdef0123", "a")], SCHEMA)
    labels = spark.createDataFrame([], LABELS)
    for kind in (toxicity, quality):
        assert {r.score for r in kind.score(documents, kind.train(documents, labels)).collect()} == {0.5}
    none = known_secrets.labelled(documents).where("false")
    assert [r.score for r in secrets.find_secrets(documents, none).collect()] == [0.5]


def test_near_duplicates_keep_columns_of_any_name(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text, "a", 1, 2, 3), (2, text.replace("word7 ", "other "), "a", 4, 5, 6), (3, "something else altogether", "b", 7, 8, 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long, node long, document long")
    kept = near_dedup.drop_near_duplicates(spark, documents)
    assert kept.columns == documents.columns
    found = {tuple(r) for r in kept.collect()}
    assert rows[2] in found and len(found) == 2 and found < set(rows)
