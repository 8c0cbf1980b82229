"""Token counts of texts under a byte-level BPE tokenizer.

Most pre-tokens (a word with its leading blank, a number, a run of marks) are
vocabulary entries that encode alone as one token. Which entries do is proved
once by encoding the whole vocabulary; such pre-tokens then cost a dictionary
lookup, and only the others go through the merge rules, once per task each.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendmap.llm.textbatch import with_text_columns
from spendmap.sources.tables import load_table

# The split rule of byte-level BPE tokenizers, as the tokenizer files' pre-tokenizer applies it.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Characters whose class (letter, number, blank) is the same in every Unicode version in use.
UNSETTLED = re.compile(
    r"[^\u0000-\u052F\u1E00-\u206F\u20A0-\u20AC\u3040-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]"
)
CACHED_LENGTH = 64
CACHE_ENTRIES = 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 byte values in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def single_token_strings(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that the tokenizer encodes, standing alone, as exactly one token."""
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    alphabet, whole = byte_alphabet(), regex.compile(PRE_TOKEN)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    strings = []
    for entry in tokenizer.get_vocab():
        if entry in special or not all(c in alphabet for c in entry):
            continue
        try:
            string = bytes(alphabet[c] for c in entry).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if whole.fullmatch(string):
            strings.append(string)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1]


def is_plain_byte_level(tokenizer_json: str) -> bool:
    """Whether the split rule above is the tokenizer's whole treatment of a text before merging."""
    rules = json.loads(tokenizer_json)
    split = rules.get("pre_tokenizer") or {}
    return (
        rules.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
    )


def token_counter(tokenizer_json: str, known: list[str]) -> Callable[[str], int]:
    """A function that counts a text's tokens exactly as the tokenizer's own encoding would."""
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    # Texts that hold an added token's string, or characters of unsettled class, are encoded whole.
    marked = re.compile("|".join(map(re.escape, added))) if added else None
    plain = is_plain_byte_level(tokenizer_json)
    split = regex.compile(PRE_TOKEN).findall

    def encode(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    class Costs(dict):
        def __missing__(self, piece: str) -> int:
            cost = encode(piece)
            if len(piece) <= CACHED_LENGTH and len(self) < len(known) + CACHE_ENTRIES:
                self[piece] = cost
            return cost

    costs = Costs.fromkeys(known, 1)

    def count(text: str) -> int:
        if not plain or (marked and marked.search(text)) or (not text.isascii() and UNSETTLED.search(text)):
            return encode(text)
        return sum(map(costs.__getitem__, split(text)))

    return count


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Whole texts are counted, without begin, end or padding tokens. A null text
    counts as empty: no bytes, no tokens. Repeated rows and an empty table need
    no special care, and a column with the name of a new one is replaced. The
    tokenizer file is read once where this function is called and sent to the
    tasks; its size is that of the vocabulary.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        rules = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((rules, single_token_strings(rules)))
    made: list[Callable[[str], int]] = []

    def compute(column: pa.Array) -> dict[str, object]:
        if not made:
            made.append(token_counter(*shared.value))
        texts = [t or "" for t in column.to_pylist()]
        tokens = [made[0](t) for t in texts]
        return {
            "n_bytes": [len(t) if t.isascii() else len(t.encode()) for t in texts],
            "n_tokens": tokens,
            "over_limit": [n > limit for n in tokens],
        }

    return with_text_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", compute, text, keep)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a 512-token context."""
    import os

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(load_table(spark, folder, "documents"), vocabulary, keep=["doc_id"])
