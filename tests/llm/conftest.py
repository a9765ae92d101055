import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up documents: copies, near copies, nulls, blanks, long and odd texts."""
    base = " ".join(f"word{i % 37} and{i % 11}" for i in range(60))
    texts = [base, base.replace(" ", "\t\n"), base.upper(), base + " extra", None, "", "  \t\n ", "one",
             "One", "café naïve 日本語 text.", "a" * 5000, "x y " * 3000, "<|endoftext|> it's  a\n\n b ",
             "\x00 nul \x1c sep", "!!! ... ,,, 3.14, 2,5 'll", base]
    rows = [(i, t, "s%d" % (i % 3) if i % 5 else None, "clash", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, score int")
