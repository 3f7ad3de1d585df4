import os

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_lines string"

# Made-up texts for the tests: nulls, blanks only, no letters, repeats, odd white space and a long one.
ODD_TEXTS = [None, "", " \n\t ", "one", "One\ttwo\x0bthree", "same line here\nsame line here", "  Same LINE here \r\nother words follow",
             "é" * 9 + "\n" + "é" * 10, "é" * 10 + "\n#|$", "word " * 9000, "x" * 30000, "<|endoftext|> is plain text", "á İ' ﬁ  5²"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, twice each under different ids, with null labels and a column whose name the operators also use."""
    rows = [(i, text, None if i % 3 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", "mine") for i, text in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, DOCUMENT).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
