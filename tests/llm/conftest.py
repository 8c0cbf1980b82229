import pytest

# Made-up rows: nulls, empty texts, repeats, odd blanks and accents, and one long text.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "One two  three\nfour",
    "a b c a b c a b c\na b c\n\na b c\n",
    "Élan vital, déjà vu; ŒUVRE ouvre naïve 漢字 かな x",
    "#tag $5 & <b> | 100% * done\r\nnext\x0bline\x0cend",
    "it's  don't 123 45.6   \n\n  <|endoftext|> tail ",
    "same text twice " * 30,
    "same text twice " * 30,
    "long " + " ".join(f"w{i * i % 977}" for i in range(30000)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, clashing extra columns and a repeated row."""
    rows = [(i, text, None if i == 4 else "en", "extra", -1) for i, text in enumerate(ODD_TEXTS)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n_words int").repartition(3)
