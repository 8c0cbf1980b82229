"""Page text, page languages, sentence pieces and surrogates."""

import os
import random
import re
from html import unescape

import pytest
from sentencepiece import SentencePieceProcessor

from spendmap.llm import html_text, language_id, personal_data, sentence_pieces

# Made-up pages: left-out end tags, hidden parts, nested lists, tables and broken markup.
PAGES = [
    ("<title>t</title><h1>A &amp; B</h1><p>one <b>two<br>three<p>four   five", "A & B\n\none two\nthree\n\nfour five"),
    ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>", "- a\n- b\n  3. x\n  4. y\n- c"),
    (
        "<table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3<tr><td>Fig<td>12</table>end",
        "Name       Qty\nApple pie  3\nFig        12\n\nend",
    ),
    ("<div hidden>no</div><div style='display: none'>no<p>no</div><span>yes</span><!-- no -->", "yes"),
    ("<pre>  a b\n   c</pre><script>if (a < b) { '</p>' }</script>2 < 3", "  a b\n   c\n\n2 < 3"),
    ("<div>d1</div><div>d2</div></p></b>x<a href='>'>y</a", "d1\nd2\n\nx" + "y"),
    (None, ""),
    ("", ""),
    ("plain\n text", "plain text"),
    ("<p>" * 3000 + "deep" + "<b>" * 3000, "deep"),
]


def test_visible_text(spark):
    pages = spark.createDataFrame([(i, h, "old") for i, (h, _) in enumerate(PAGES)], "page_id long, html string, text string")
    rows = {r.page_id: r for r in html_text.extract_text(pages).collect()}
    for i, (_, text) in enumerate(PAGES):
        if i != 5:
            assert rows[i].text == text
        assert rows[i].n_chars == len(rows[i].text)
    assert rows[5].text.split() == ["d1", "d2", "xy"]


def test_no_shown_word_of_a_stored_page_is_lost(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    for row in html_text.extract_text(pages).collect():
        body = re.sub(r"(?s)<head>.*?</head>|<(script|style)\b.*?</\1>|<!--.*?-->", " ", row.html)
        expected = unescape(re.sub(r"<[^>]*>", " ", body)).split()
        shown = re.sub(r"(?m)^ *- ", "", row.text).split()
        assert "".join(shown) == "".join(expected)


def test_languages_of_unseen_pages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = docs.where("doc_id % 3 = 0 and n_chars > 200")
    # Made-up pages around held-out texts; a quarter declares English whatever the text is.
    pages = held_out.selectExpr(
        "doc_id as page_id",
        "lang",
        "concat('https://', lang, doc_id % 7, '.example.', if(lang = 'en', 'com', lang), '/x') as url",
        "concat('<html lang=\"', if(doc_id % 4 = 0, 'en', lang), '\"><body><p>', text) as html",
    )
    rows = language_id.identify_languages(pages, docs.where("doc_id % 3 > 0")).collect()
    assert len(rows) == held_out.count()
    assert sum(r.language == r.lang for r in rows) / len(rows) > 0.98
    assert all(0 < r.confidence <= 1 for r in rows)


def test_language_of_pages_without_text_comes_from_their_host(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    french = docs.where("lang = 'fr'").selectExpr("'http://un.example.fr/' as url", "text as html")
    empty = spark.createDataFrame(
        [("http://un.example.fr/2", None), ("http://autre.fr", ""), (None, None)], "url string, html string"
    )
    rows = language_id.identify_languages(french.union(empty).union(empty), docs).where("html is null or html = ''")
    found = {(r.url, r.language) for r in rows.collect()}
    assert {("http://un.example.fr/2", "fr"), ("http://autre.fr", "fr")} <= found
    assert rows.count() == 6
    assert not language_id.identify_languages(empty.limit(0), docs).count()


def test_pieces_equal_the_original_library_and_decode(spark, odd_docs, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = SentencePieceProcessor(model_file=path)
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    for docs in (odd_docs, stored):
        encoded = sentence_pieces.encode_pieces(docs.withColumnRenamed("text", "original"), path, text="original")
        for r in sentence_pieces.decode_pieces(encoded, path).collect():
            assert r.token_ids == original.encode(r.original or "")
            assert r.n_tokens == len(r.token_ids) and r.round_trip
            assert r.text == (r.original or "")
    marker = spark.createDataFrame([("a ▁ b",)], "text string")
    assert not sentence_pieces.encode_pieces(marker, path).first().round_trip


def test_pieces_of_random_texts_while_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "CACHE_WORDS", 60)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = sentence_pieces.PieceCodec(file.read())
    parts = ["a", "b", " ", "  ", "\n", "é", "▁", "\t", "\r", "😀", "word", "the", "\x00", "<0x0A>", " \n "]
    choose = random.Random(3)
    for _ in range(60):
        texts = ["".join(choose.choices(parts, k=choose.randrange(12))) for _ in range(20)]
        expected = codec.original.encode(texts)
        ids, sizes, same = codec.encode(texts)
        assert ids.tolist() == [i for row in expected for i in row]
        assert sizes.tolist() == [len(row) for row in expected]
        assert same == [codec.original.decode(row) == text for row, text in zip(expected, texts, strict=True)]


# Made-up personal data.
PRIVATE = (
    "Dr. Anna Smith met James O'Neil; Smith paid. Call (212) 555-0188 or +1 212-555-0188. SSN 123-45-6789, "
    "Frau Müller, Иван Петров, host 10.20.30.40, Ann.Lee@mail.example.com, ann.lee@mail.example.com, "
    'card 5500 0000 0000 0004, token = "0123456789abcdef0123".'
)


def test_surrogates_keep_format_identity_and_distinctness():
    make = personal_data.Surrogates("key")
    text, found = make.replace(PRIVATE)
    for secret in ("Anna", "Smith", "Neil", "555-0188", "6789", "Müller", "Петров", "10.20.30.40", "Lee", "0004", "abcdef"):
        assert secret not in text
    made = {original: new for _, original, new in found}
    assert made["Anna Smith"].endswith(" " + made["Smith"])
    assert made["Anna Smith"].split()[0] in personal_data.GIVEN_NAMES["latin female"]
    assert re.sub(r"\D", "", made["(212) 555-0188"]) == re.sub(r"\D", "", made["+1 212-555-0188"])[1:]
    assert made["Ann.Lee@mail.example.com"].lower() == made["ann.lee@mail.example.com"]
    card = re.sub(r"\D", "", made["5500 0000 0000 0004"])
    assert personal_data.luhn_digit(card[:-1]) == int(card[-1])
    assert make.replace(PRIVATE) == personal_data.Surrogates("key").replace(PRIVATE)
    assert text != personal_data.Surrogates("other").replace(PRIVATE)[0]


@pytest.mark.parametrize("sizes", [[10, 10, 10], [26], [5, 21, 3, 2], [256, 4]])
def test_the_permutation_reaches_everything_and_fixes_nothing(sizes):
    from itertools import product

    permutation = personal_data.Permutation("k")
    every = list(product(*map(range, sizes)))
    made = [tuple(permutation.apply("x", list(v), sizes)) for v in every]
    assert sorted(made) == every
    assert all(a != b for a, b in zip(every, made, strict=True))


def test_clean_text_stays_and_columns_too(spark, odd_docs, data_root):
    clean = "Version 2.0.1, 1234567890123456, 3.14159, 10:30, 2024-05-06, a @ b, section 4.2.1.3.5, token of thanks"
    assert personal_data.Surrogates("k").replace(clean) == (clean, [])
    rows = personal_data.replace_personal_data(odd_docs, "k").collect()
    assert sorted(map(repr, (tuple(r)[:5] for r in rows))) == sorted(map(repr, map(tuple, odd_docs.collect())))
    stored = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    replaced = personal_data.replace_personal_data(stored, "k", entities=True)
    assert replaced.where("n_entities > 0").count()
    assert not personal_data.surrogate_collisions(replaced).count()
