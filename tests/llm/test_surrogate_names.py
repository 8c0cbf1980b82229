"""No two names share a surrogate, listed or not."""

from itertools import product

from spendmap.llm.personal_data import NAME_LIST_OF, Surrogates, replace_personal_data, surrogate_collisions


def test_unlisted_names_never_get_listed_ones():
    make = Surrogates("key")
    # All words with the shape of Ian and of Eva.
    consonants, vowels = "bcdfghjklmnpqrstvwxyz", "aeiou"
    words = ["".join(w).capitalize() for w in [*product(vowels, vowels, consonants), *product(vowels, consonants, vowels)]]
    words = sorted({*words, *NAME_LIST_OF})
    made = {word: make.name(word) for word in words}
    assert len(set(made.values())) == len(words)
    assert all((word in NAME_LIST_OF) == (new in NAME_LIST_OF) and word != new for word, new in made.items())


def test_the_collision_check_sees_persons(spark):
    entity = "array<struct<kind: string, original: string, surrogate: string>>"
    shared = spark.createDataFrame([([("person", "Ann", "Eva"), ("person", "Udo", "Eva")],)], f"entities {entity}")
    assert surrogate_collisions(shared).count() == 1
    docs = spark.createDataFrame([("Mr Ann, Mr Udo, Mr ANN and Eva Miller",)], "text string")
    assert not surrogate_collisions(replace_personal_data(docs, "key", entities=True)).count()
