"""Pages are returned with a null language where there is nothing to learn from."""

import pytest

from spendmap.llm.language_id import identify_languages


@pytest.mark.parametrize("rows", [[], [("some text", None), (None, "en")]])
def test_no_labelled_text_gives_null_languages(spark, rows):
    pages = spark.createDataFrame([(1, "http://a.fr", "<p>a"), (2, None, None)], "page_id long, url string, html string")
    found = identify_languages(pages, spark.createDataFrame(rows, "text string, lang string"), keep=["page_id"])
    assert found.columns == ["page_id", "language", "confidence"]
    assert sorted(map(tuple, found.collect())) == [(1, None, None), (2, None, None)]
