"""Replace personal data and secrets in texts with keyed surrogates.

Each kind of entity has a detector. A surrogate is made by a keyed permutation
of all values of the same shape, so it keeps length, script, letter case and
punctuation; the same value always gets the same surrogate, wherever it is
mentioned, and two values never share one. The permutation has no fixed points:
nothing maps to itself.
"""

from __future__ import annotations

import os
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.llm.textbatch import with_text_columns
from spendmap.sources.tables import load_table

ROUNDS = 8

# Letters that replace each other: vowels and consonants of each script stay apart, so names stay readable.
LETTER_GROUPS = [
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áéíóúàèìòùâêîôûäëïöü",
    "ñçßšžčřďťňłćśźż",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
]
GROUP_OF = {letter: group for group in LETTER_GROUPS for letter in group}
HAN = (0x4E00, 0x9FA5)
HEX = "0123456789abcdef"

# Common given names by script and gender; a name is replaced by another of the same list.
GIVEN_NAMES = {
    "latin female": "Abigail Alexandra Alice Alicia Alison Amanda Amelia Amy Ana Andrea Angela Anita Anja Anna Anne "
    "Annette Antonia Ashley Astrid Barbara Beatriz Bettina Birgit Brenda Brigitte Camille Carla Carmen "
    "Carol Caroline Catherine Cecilia Céline Charlotte Christina Christine Claire Clara Claudia "
    "Cristina Cynthia Deborah Denise Diana Donna Doris Dorothy Eleanor Elena Elisabeth Elizabeth Ella "
    "Emily Emma Erika Esther Eva Evelyn Fiona Françoise Franziska Gabriela Gabriele Gisela Gloria "
    "Hannah Heather Heidi Heike Helen Helena Ingrid Irene Isabel Isabella Isabelle Jacqueline Jane "
    "Janet Jennifer Jessica Joan Joanna Jocelyn Judith Julia Julie Juliette Karen Karin Katharina "
    "Katherine Kathleen Kelly Kimberly Kristina Laura Lauren Leah Lena Linda Lisa Lucia Lucía Lucy "
    "Luisa Madeleine Manuela Margaret Margarita María Maria Marie Marion Marta Martha Martina Mary "
    "Megan Melanie Melissa Michelle Mónica Monica Monika Monique Nancy Natalia Natalie Nathalie Nicole "
    "Nina Nora Olivia Pamela Patricia Paula Petra Pilar Rachel Raquel Rebecca Renate Rita Rosa Ruth "
    "Sabine Samantha Sandra Sara Sarah Sharon Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie "
    "Stephanie Susan Susanne Sylvie Tanja Teresa Theresa Tina Ursula Valérie Vanessa Véronique Verónica "
    "Victoria Wendy Yolanda Yvonne Aisha Fatima Leila Mei Priya Yuki Zainab",
    "latin male": "Aaron Adam Adrian Alain Alan Albert Alberto Alejandro Alexander Alfredo Ali Álvaro Andreas Andrés "
    "Andrew Ángel Anthony Antoine Antonio Arthur Axel Benjamin Bernard Bernd Brandon Brian Bruno Carl "
    "Carlos Charles Christian Christoph Christopher Claude Daniel David Dennis Diego Dieter Dirk Donald "
    "Douglas Eduardo Edward Enrique Eric Étienne Eugene Felix Fernando Francisco Franck François Frank "
    "Frédéric Friedrich Gabriel Gary George Georg Gérard Gerald Gerhard Gilles Gregory Günter Guillaume "
    "Hans Harald Harold Heinz Helmut Henri Henry Herbert Hugo Ian Ignacio Jack Jacob Jacques Jaime "
    "James Jan Jason Javier Jeffrey Jeremy Jérôme Jesús Joachim Joe John Jonathan Jörg Jorge José "
    "Joseph Joshua Juan Julien Jürgen Karl Keith Kenneth Kevin Klaus Kurt Larry Laurent Lawrence Leo "
    "Leon Louis Luc Lucas Luis Lukas Manfred Manuel Marc Marco Marcel Marcus Mario Markus Martin "
    "Mathieu Matthew Matthias Maurice Max Michael Michel Miguel Nathan Nicholas Nicolas Oliver Olivier "
    "Oscar Pablo Pascal Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Rainer Ralf Ramón Raúl "
    "Raymond René Ricardo Richard Robert Roberto Roger Roland Ronald Rubén Ryan Samuel Santiago Scott "
    "Sebastian Sergio Simon Stefan Stephan Stephen Steven Sven Thierry Thomas Timothy Tobias Tom "
    "Torsten Ulrich Uwe Victor Vincent Walter Werner William Wolfgang Xavier Yves Ahmed Hassan Hiroshi "
    "Ibrahim Mohamed Mohammed Omar Raj Wei Yusuf",
    "cyrillic female": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "cyrillic male": "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
}
NAME_LISTS = [names.split() for names in GIVEN_NAMES.values()]
NAME_LIST_OF = {name: names for names in NAME_LISTS for name in names}
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Sir Lady Herr Frau Monsieur Madame Mademoiselle Mme Señor Señora Señorita Sr Sra Don Doña "
    "Г-н Г-жа"
).split()

CAPITALISED = r"[^\W\d_a-zß-öø-ÿ](?:[^\W\d_]+(?:[-'’][^\W\d_]+)?|['’][^\W\d_]+)"
TITLED = re.compile(
    rf"\b(?:(?:{'|'.join(TITLES)})\.?|[Mm]y name is|[Ss]incerely,|[Rr]egards,|[Ss]igned by)\s(?P<name>{CAPITALISED}(?:[ ]{CAPITALISED})?)\b"
)
# Two capitalised words, with or without an initial between them; the first may be a given name.
PAIR = re.compile(rf"\b(?P<given>{CAPITALISED})(?=(?:[ ][^\W\d_a-z]\.)?[ ](?P<family>{CAPITALISED})\b)")
EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.)+[^\W\d_]{2,24}(?![\w-])")
SECRET = re.compile(
    r"\b(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key|auth)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
    r"(?P<value>[A-Za-z0-9+/_=-]{12,})",
    re.IGNORECASE,
)
ADDRESS = re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)")
# At least two colons; what matches is then read as an address, which times and most code are not.
ADDRESS_6 = re.compile(
    r"(?<![\w:.])(?=[\da-fA-F]{0,4}:[\da-fA-F]{0,4}:)[\da-fA-F:]{1,38}(?:(?:\.\d{1,3}){3}|[\da-fA-F]|::)"
    r"(?!\w|\.\d|:[\da-fA-F])"
)
# Numbers that start with 3 to 6, and those of 16 digits from 2221 to 2720.
CARD = re.compile(
    r"(?<![\d.,-])(?:[3-6]\d{3}(?:[ -]?\d){9,15}"
    r"|(?:222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)(?:[ -]?\d){12})(?![\d-])"
)
SOCIAL = re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])")
PHONE = re.compile(
    r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{1,5}(?:[ .-]?\d{2,5}){1,4}"
    r"|(?:\(\d{3}\)[ ]?|\d{3}[-.])\d{3}[-.]\d{4})(?![\w-])"
)
# Without a country code: area codes after a zero, pairs of digits, and 3-3-4 with blanks.
LOCAL_PHONE = re.compile(
    r"(?<![\w.,+/-])(?:(?:\(0\d{1,4}\)[ ]?|0[1-9]\d{0,3}(?:[ ]?[/-][ ]?|[ ]))\d{3,8}(?:[ -]\d{2,5}){0,3}"
    r"|0[1-9](?:[ .-]\d{2}){4}|[67]\d{2}(?:[ ]\d{2}){3}|[2-9]\d{2}[ ][2-9]\d{2}[ ]\d{4})(?![\w-]|[.,/]\d)"
)
# Any grouping of digits after a word for telephone.
LABELLED_PHONE = re.compile(
    r"\b(?:tel|telephone|telefon|teléfono|tél|téléphone|phone|fax|mobile|mobil|móvil|тел|телефон)(?:\.:?|:)\s{0,2}"
    r"(?P<number>\(?\d[\d ()./-]{4,18}\d)(?![\w-])",
    re.IGNORECASE,
)
LOCAL_DIGITS = range(8, 14)
DIGIT = re.compile(r"\d")
NATIONAL_DIGITS = 10


class Permutation:
    """Keyed permutation, without fixed points, of all symbol sequences of the same shape."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _draw(self, label: str, turn: int, value: int) -> int:
        message = f"{label}|{turn}|{value}".encode()
        return int.from_bytes(blake2b(message, key=self.key, digest_size=64).digest(), "big")

    def apply(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """Map ``values``, where ``values[i] < sizes[i]``, to another such sequence.

        A Feistel network over the two halves permutes all sequences. Stepping
        to the next one between the network and its inverse leaves none in place.
        """
        label = f"{kind}|{sizes}"
        middle = (len(values) + 1) // 2
        left, left_size = self._join(values[:middle], sizes[:middle])
        right, right_size = self._join(values[middle:], sizes[middle:])
        for turn in range(ROUNDS):
            left = (left + self._draw(label, 2 * turn, right)) % left_size
            right = (right + self._draw(label, 2 * turn + 1, left)) % right_size
        place = (left * right_size + right + 1) % (left_size * right_size)
        left, right = divmod(place, right_size)
        for turn in reversed(range(ROUNDS)):
            right = (right - self._draw(label, 2 * turn + 1, left)) % right_size
            left = (left - self._draw(label, 2 * turn, right)) % left_size
        return self._split(left, sizes[:middle]) + self._split(right, sizes[middle:])

    @staticmethod
    def _join(values: list[int], sizes: list[int]) -> tuple[int, int]:
        total, size = 0, 1
        for value, radix in zip(values, sizes, strict=True):
            total, size = total * radix + value, size * radix
        return total, size

    @staticmethod
    def _split(total: int, sizes: list[int]) -> list[int]:
        values = []
        for radix in reversed(sizes):
            total, value = divmod(total, radix)
            values.append(value)
        return values[::-1]

    def characters(self, kind: str, text: str, alphabet: Callable[[str], str | None]) -> str:
        """Permute the characters that have an alphabet; letter case and all others stay."""
        places = [(i, group) for i, c in enumerate(text) if (group := alphabet(c.lower())) and len(c.lower()) == 1]
        if not places:
            return text
        made = self.apply(kind, [g.index(text[i].lower()) for i, g in places], [len(g) for _, g in places])
        result = list(text)
        for (i, group), value in zip(places, made, strict=True):
            new = group[value]
            result[i] = new.upper() if text[i] != text[i].lower() and len(new.upper()) == 1 else new
        return "".join(result)


@lru_cache(1)
def _han() -> str:
    return "".join(map(chr, range(*HAN)))


def _any_alphabet(char: str) -> str | None:
    if "0" <= char <= "9":
        return "0123456789"
    return GROUP_OF.get(char) or (_han() if HAN[0] <= ord(char) < HAN[1] else None)


def _digits(char: str) -> str | None:
    return "0123456789" if "0" <= char <= "9" else None


def _is_address_6(text: str) -> bool:
    """Whether the text is an IPv6 address that names a host; a few letters around colons are code."""
    if not DIGIT.search(text) or not text.strip("0:"):
        return False
    try:
        return bool(IPv6Address(text))
    except ValueError:
        return False


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


class Surrogates:
    """Finds entities in a text and replaces them; the same key gives the same replacements."""

    def __init__(self, key: str):
        self.permutation = Permutation(key)
        self.cached = lru_cache(100_000)(self._make)

    def _make(self, kind: str, value: str) -> str:
        permute = self.permutation.characters
        if kind == "email":
            name, _, domain = value.rpartition("@")
            host, _, suffix = domain.rpartition(".")
            return f"{permute('email', name, _any_alphabet)}@{permute('domain', host, _any_alphabet)}.{suffix}"
        if kind == "secret":
            if all(c in HEX for c in value.lower()):
                return permute("hex", value, lambda c: HEX if c in HEX else None)
            return permute("secret", value, _any_alphabet)
        if kind == "address":
            octets = self.permutation.apply(kind, [int(x) for x in value.split(".")], [256] * 4)
            return ".".join(map(str, octets))
        if kind == "address 6":
            return self._address_6(value)
        if kind == "card":
            digits = re.sub(r"\D", "", value)
            issuer = 4 if digits[0] == "2" else 1  # only some numbers that start with 2 are cards
            made = digits[:issuer] + permute(kind, digits[issuer:-1], _digits)
            return _refill(value, made + str(luhn_digit(made)))
        if kind == "phone":
            digits = re.sub(r"\D", "", value)
            kept = max(0, len(digits) - NATIONAL_DIGITS)
            return _refill(value, digits[:kept] + permute(kind, digits[kept:], _digits))
        if kind == "person":
            return " ".join(map(self.name, value.split(" ")))
        return permute(kind, value, _digits)

    def _address_6(self, value: str) -> str:
        """Another IPv6 address with as many digits in each group; zero groups stay, however they are written."""
        if "." in value:
            head, _, tail = value.rpartition(":")
            return f"{head}:{self._make('address', tail)}"
        groups = [g for part in value.split(":") if (g := part.lstrip("0"))]
        least = [16 ** (len(g) - 1) for g in groups]
        offsets = [int(g, 16) - low for g, low in zip(groups, least, strict=True)]
        made = self.permutation.apply("address 6", offsets, [15 * low for low in least])
        new = iter([f"{x + low:x}" for x, low in zip(made, least, strict=True)])
        result = re.sub(r"[\da-fA-F]+", lambda m: next(new).zfill(len(m[0])) if m[0].strip("0") else m[0], value)
        return result.upper() if value != value.lower() else result

    def name(self, word: str) -> str:
        """Another given name of the same gender and script, or a family name of the same shape."""
        if names := NAME_LIST_OF.get(word.capitalize()):
            made = names[self.permutation.apply("given name", [names.index(word.capitalize())], [len(names)])[0]]
            return made.upper() if word.isupper() else made
        # Listed names belong to the other permutation, so go on to the next that is not listed.
        made = self.permutation.characters("family name", word, _any_alphabet)
        while made.capitalize() in NAME_LIST_OF:
            made = self.permutation.characters("family name", made, _any_alphabet)
        return made

    def find(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Start, end and kind of every entity; where two overlap, the first detector's stands."""
        if "@" in text:
            yield from ((m.start(), m.end(), "email") for m in EMAIL.finditer(text))
        if "=" in text or ":" in text:
            yield from ((*m.span("value"), "secret") for m in SECRET.finditer(text))
        if DIGIT.search(text):
            yield from ((m.start(), m.end(), "address 6") for m in ADDRESS_6.finditer(text) if _is_address_6(m[0]))
            yield from ((m.start(), m.end(), "address") for m in ADDRESS.finditer(text))
            for m in CARD.finditer(text):
                digits = re.sub(r"\D", "", m[0])
                if luhn_digit(digits[:-1]) == int(digits[-1]):
                    yield m.start(), m.end(), "card"
            yield from ((m.start(), m.end(), "social") for m in SOCIAL.finditer(text))
            yield from ((m.start(), m.end(), "phone") for m in PHONE.finditer(text))
            yield from ((*m.span("number"), "phone") for m in LABELLED_PHONE.finditer(text))
            for m in LOCAL_PHONE.finditer(text):
                if len(re.sub(r"\D", "", m[0])) in LOCAL_DIGITS:
                    yield m.start(), m.end(), "phone"
        families = set()
        for m in TITLED.finditer(text):
            yield *m.span("name"), "person"
            families.add(m["name"].split(" ")[-1])
        for m in PAIR.finditer(text):
            if m["given"] in NAME_LIST_OF:
                yield m.start(), m.end("family"), "person"
                families.add(m["family"])
        if families:  # later mentions by family name alone
            alone = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(families)))})\b")
            yield from ((m.start(), m.end(), "person") for m in alone.finditer(text))

    def replace(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """The text with surrogates, and (kind, original, surrogate) of each entity in order."""
        taken: list[tuple[int, int, str]] = []
        for start, end, kind in sorted(
            ((s, e, (i, k)) for i, (s, e, k) in enumerate(self.find(text))), key=lambda x: (x[0], x[2][0])
        ):
            if not taken or start >= taken[-1][1]:
                taken.append((start, end, kind[1]))
        parts, found, position = [], [], 0
        for start, end, kind in taken:
            original = text[start:end]
            made = self.cached(kind, original)
            parts += [text[position:start], made]
            found.append((kind, original, made))
            position = end
        return "".join([*parts, text[position:]]) if taken else text, found


def _refill(layout: str, digits: str) -> str:
    """Put new digits into the places of the old ones."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in layout)


ENTITY = "struct<kind: string, original: string, surrogate: string>"


def replace_personal_data(
    docs: DataFrame, key: str, text: str = "text", keep: list[str] | None = None, entities: bool = False
) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and social-security numbers, secrets and names.

    The text column gets the new text; ``n_entities`` counts replacements. With
    ``entities=True`` the column ``entities`` lists each one with its original,
    for audits such as :func:`surrogate_collisions`. Whoever knows ``key`` can
    undo the replacement, so keep it secret.

    A null text stays null and an empty one empty. Repeated rows are replaced
    alike, other columns stay as they are, and columns with the names of new
    ones are replaced. Runs on each text by itself, without a shuffle.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    made: list[Surrogates] = []

    def compute(column: pa.Array) -> dict[str, object]:
        if not made:
            made.append(Surrogates(key))
        done = [(None, []) if t is None else made[0].replace(t) for t in column.to_pylist()]
        result: dict[str, object] = {text: [t for t, _ in done], "n_entities": [len(found) for _, found in done]}
        if entities:
            result["entities"] = [
                [{"kind": k, "original": o, "surrogate": s} for k, o, s in found] for _, found in done
            ]
        return result

    columns = f"`{text}` string, n_entities long" + (f", entities array<{ENTITY}>" if entities else "")
    order = list(docs.columns if keep is None else keep)
    replaced = with_text_columns(docs, columns, compute, text, [c for c in order if c != text])
    return replaced.select(*dict.fromkeys([*order, *replaced.columns]))


def surrogate_collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original (letter case aside); empty by construction."""
    each = replaced.select(F.explode("entities").alias("e")).select("e.*")
    return (
        each.select("kind", F.lower("original").alias("original"), F.lower("surrogate").alias("surrogate"))
        .distinct()
        .groupBy("kind", "surrogate")
        .agg(F.count(F.lit(1)).alias("originals"))
        .where("originals > 1")
    )


def surrogate_key() -> str:
    """The secret key in the environment variable ``SURROGATE_KEY``, or else a new random one.

    Surrogates of a random key agree within one run, but with no other run, and
    nobody can undo them.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def document_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with personal data replaced, and how many entities it held.

    Without a ``key``, that of :func:`surrogate_key` is used.
    """
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key or surrogate_key())
