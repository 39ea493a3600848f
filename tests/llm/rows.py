"""Small made-up document tables for the tests of this folder."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=0):
    """A documents table of the given texts (None for null), ids counted from ``first_id``."""
    rows = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, DOCS)
