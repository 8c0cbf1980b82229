"""The language that a page declares is found wherever the declaration stands."""

import pytest

from spendmap.llm.language_id import text_and_declaration

LONG = "x" * 30_000


@pytest.mark.parametrize(
    ("html", "declared"),
    [
        (f"<!-- {LONG} --><html lang='fr-CA'><p>a", "fr"),
        (f"<html><head><style>{LONG}</style><meta http-equiv=Content-Language content=DE>", "de"),
        (f"<html><script>{LONG}</script><meta content='es' http-equiv='content-language'>", "es"),
        ('<html class="x" xml:lang="en"><meta http-equiv="content-language" content="fr">', "en"),
        ("<!-- <html lang=fr> --><html data-lang=de><p lang=es>a", None),
        (None, None),
    ],
)
def test_declarations_anywhere_in_the_page(html, declared):
    assert text_and_declaration(html)[1] == declared
