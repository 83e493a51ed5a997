import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: copies, shared passages, repeated lines, odd white space, nulls, a long text,
    and an extra column whose name the operators use themselves."""
    word = lambda i: f"w{i * 7919 % 10007}x"
    passage = " ".join(map(word, range(200, 275)))
    lines = "\n".join(" ".join(map(word, range(i, i + 9))) for i in range(400, 1300, 9))
    texts = [
        " ".join(map(word, range(120))) + " " + passage,
        passage + "\n" + " ".join(map(word, range(600, 700))),
        lines,
        "One more line above\n" + lines,
        " ".join(map(word, range(120))) + " " + passage,
        "", None, " \t\n ", "two words", "Don't stop,  now.\n It's <|endoftext|> ▁ é́ 😀.",
        "same same same same same same " * 20,
        " ".join(map(word, range(1000, 7000))),
        "%%% &&& ### " * 30,
    ]
    rows = [(i, x, None if i % 5 == 0 else "en", "a", i, "extra") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").repartition(3)


@pytest.fixture(scope="session")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}
