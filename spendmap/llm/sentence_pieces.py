"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is a protobuf message. From it the normaliser, the word-start
marker, the vocabulary with its scores (or merge order) and the byte fallback
are rebuilt as a ``tokenizers`` pipeline. Pieces never span a word start, so
each task encodes a distinct word once, in multithreaded batches, and checks
every one of them against the SentencePiece library itself. The token ids of
every text are decoded again and compared with it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendmap.llm.textbatch import with_text_columns
from spendmap.sources.tables import load_table

MARKER = "▁"
WORD = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+")
# The same, with line breaks apart.
WORD_IN_LINE = re.compile(f"{MARKER}+[^{MARKER}\n]*|\n|[^{MARKER}\n]+")
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
CACHE_WORDS = 150_000
# New words are encoded in groups of this many, one word a line.
GROUP_WORDS = 64


def _merges(pieces: list[str], scores: list[float]) -> list[tuple[str, str]]:
    """Merge rules of a BPE model: every split of a piece into two pieces, best-scored piece first."""
    ids = {piece: i for i, piece in enumerate(pieces)}
    rules = [
        (-score, ids[piece[:k]], ids[piece[k:]])
        for piece, score in zip(pieces, scores, strict=True)
        for k in range(1, len(piece))
        if piece[:k] in ids and piece[k:] in ids
    ]
    return [(pieces[left], pieces[right]) for _, left, right in sorted(rules)]


def build_tokenizer(model: bytes, normalise: bool = True):
    """A ``tokenizers`` pipeline that encodes and decodes as the SentencePiece model does.

    With ``normalise=False`` it takes text that is already normalised, with
    word-start markers.
    """
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    trainer, rules = proto.trainer_spec, proto.normalizer_spec
    pieces, scores = [p.piece for p in proto.pieces], [p.score for p in proto.pieces]
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    if trainer.model_type == UNIGRAM:
        engine = models.Unigram(list(zip(pieces, scores, strict=True)), unknown, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        engine = models.BPE(
            vocab={piece: i for i, piece in enumerate(pieces)},
            merges=_merges(pieces, scores),
            unk_token=pieces[unknown],
            fuse_unk=True,
            byte_fallback=trainer.byte_fallback,
        )
    else:
        raise ValueError(f"unsupported SentencePiece model type {trainer.model_type}")
    tokenizer = Tokenizer(engine)
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    if rules.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARKER))
    if normalise and steps:
        tokenizer.normalizer = normalizers.Sequence(steps)
    if _words_are_separate(pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORD.pattern), "isolated")
    if user := [p.piece for p in proto.pieces if p.type == USER_DEFINED]:
        tokenizer.add_tokens(user)
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else [])
    )
    return tokenizer


def _words_are_separate(pieces: list[str]) -> bool:
    """Whether no piece goes on past the start of a new word."""
    return not any(MARKER in piece.lstrip(MARKER) for piece in pieces)


def _piece_bytes(piece: str, kind: int) -> bytes:
    """What a piece stands for in UTF-8; a byte that no text holds for pieces that stand for no text."""
    if kind == BYTE:
        return bytes([int(piece[3:-1], 16)])
    return b"\xff" if kind in (UNKNOWN, CONTROL) else piece.replace(MARKER, " ").encode()


class PieceCodec:
    """Encodes and decodes texts with one SentencePiece model; ids equal the library's own."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        # A few threads for each task: other tasks share the machine, and every thread keeps memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        self.original = SentencePieceProcessor(model_proto=model)
        # Encoding word by word needs a normaliser that only marks word starts, and line breaks that always
        # become a byte of their own.
        self.by_word = (
            _words_are_separate([p.piece for p in proto.pieces])
            and not any(p.type == USER_DEFINED for p in proto.pieces)
            and not rules.precompiled_charsmap
            and not rules.remove_extra_whitespaces
            and rules.add_dummy_prefix
            and rules.escape_whitespaces
            and any(p.piece == MARKER for p in proto.pieces)
            and proto.trainer_spec.byte_fallback
            and not any("\n" in p.piece for p in proto.pieces)
        )
        # Words are normalised before they are encoded. One tokenizer is enough for them and for decoding.
        self.tokenizer = build_tokenizer(model, normalise=not self.by_word)
        self.line_break = self.tokenizer.token_to_id("<0x0A>")
        # The ids of word ``k`` are ``ids[starts[k] : starts[k + 1]]``; ``again[k]`` tells if a later batch used it.
        self.words: dict[str, int] = {"\n": 0}
        self.ids = np.array([self.line_break or 0], dtype=np.int32)
        self.starts = np.array([0, 1], dtype=np.int64)
        self.again = np.ones(1, dtype=bool)
        # The bytes of piece ``i`` are ``piece_bytes[piece_starts[i] : piece_starts[i + 1]]``.
        pieces = [_piece_bytes(p.piece, p.type) for p in proto.pieces]
        self.piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.piece_starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def _forget(self) -> None:
        """Keep only the words that came again after they were learned; if those are too many, none."""
        self.again[0] = True
        kept = np.flatnonzero(self.again)
        if len(kept) > CACHE_WORDS // 2:
            kept = kept[:1]
        names, sizes = list(self.words), np.diff(self.starts)
        chosen = np.zeros(len(names), dtype=bool)
        chosen[kept] = True
        self.words = {names[old]: new for new, old in enumerate(kept.tolist())}
        self.ids = self.ids[np.repeat(chosen, sizes)]
        self.starts = np.concatenate([[0], np.cumsum(sizes[kept])])
        self.again = np.zeros(len(kept), dtype=bool)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """Token ids of all texts in a row, how many each has, and whether they decode to the same text."""
        if not self.by_word:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self._check(texts, ids)
            same = [a == b for a, b in zip(self.decode(ids), texts, strict=True)]
            return np.array(list(chain.from_iterable(ids)), np.int32), np.array([len(i) for i in ids], np.int64), same
        split = [WORD_IN_LINE.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        if len(self.words) > CACHE_WORDS:
            self._forget()
        known = len(self.words)
        self._learn(set(chain.from_iterable(split)) - self.words.keys())
        number = np.array([len(words) for words in split], dtype=np.int64)
        word = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, int(number.sum()))
        self.again[word[word < known]] = True
        first, length = self.starts[word], self.starts[word + 1] - self.starts[word]
        ends = np.concatenate([[0], np.cumsum(length)])
        flat = self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], length)]
        bounds = np.concatenate([[0], ends[np.cumsum(number)]])
        decoded = self._decoded_bytes(flat, bounds)
        same = [made == text.encode() for made, text in zip(decoded, texts, strict=True)]
        for k in (k for k, ok in enumerate(same) if not ok):  # pieces without bytes of their own
            same[k] = self.decode([flat[bounds[k] : bounds[k + 1]].tolist()])[0] == texts[k]
        return flat, np.diff(bounds), same

    def _decoded_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Decode the token ids of each text to UTF-8, without the blank that encoding puts first."""
        first, length = self.piece_starts[ids], self.piece_starts[ids + 1] - self.piece_starts[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        data = self.piece_bytes[np.arange(ends[-1]) + np.repeat(first - ends[:-1], length)].tobytes()
        edges = ends[bounds].tolist()
        return [data[a:b].removeprefix(b" ") for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def _learn(self, words: Iterable[str]) -> None:
        """Encode new words and check them against the library.

        A group of words is encoded as one text with a word in each line. No
        piece holds a line break, so its byte's id marks where a word's ids end.
        """
        new = list(words)
        if not new:
            return
        groups = [new[k : k + GROUP_WORDS] for k in range(0, len(new), GROUP_WORDS)]
        marked = ["\n" + "\n".join(group) for group in groups]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([MARKER + t for t in marked], add_special_tokens=False)]
        texts = [t.replace(MARKER, " ") for t in marked]
        self._check(texts, ids)
        # Each text starts with a lone marker, which the library puts there.
        flat = np.array(list(chain.from_iterable(i[1:] for i in ids)), dtype=np.int32)
        breaks = np.flatnonzero(flat == self.line_break)
        sizes = np.diff(np.append(breaks, len(flat))) - 1
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, flat[flat != self.line_break]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.again = np.concatenate([self.again, np.zeros(len(new), dtype=bool)])

    def _check(self, texts: list[str], ids: list[list[int]]) -> None:
        """Stop if the rebuilt pipeline and the SentencePiece library differ on any text."""
        for text, ours, theirs in zip(texts, ids, self.original.encode(texts, num_threads=1), strict=True):
            if ours != theirs:
                raise ValueError(f"encodings differ for {text[:80]!r}: {ours[:20]} and {theirs[:20]}")

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Texts of the given token ids."""
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a worker process, with the words they have learned."""
    return PieceCodec(model)


def encode_pieces(
    docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (decoding gives the text back).

    Whole texts are encoded, without begin or end tokens. A null text counts as
    empty and has no tokens. The text comes back changed only where the model's
    normaliser changes it, for instance a literal word-start marker. Repeated
    rows and an empty table need no special care, and columns with the names of
    new ones are replaced. The model file is read once where this function is
    called and sent to the tasks; its size is that of the vocabulary.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(column: pa.Array) -> dict[str, object]:
        flat, sizes, same = shared_codec(shared.value).encode([t or "" for t in column.to_pylist()])
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return {
            "token_ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
            "n_tokens": sizes,
            "round_trip": same,
        }

    return with_text_columns(docs, "token_ids array<int>, n_tokens long, round_trip boolean", compute, text, keep)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Turn token ids back into texts, in the column ``text``; null ids give a null text."""
    from pyspark.sql.functions import pandas_udf

    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(column):
        texts = shared_codec(shared.value).decode([[] if row is None else list(row) for row in column])
        return column.__class__([None if row is None else t for row, t in zip(column, texts, strict=True)])

    import pandas as pd

    decode.__annotations__ = {"column": pd.Series, "return": pd.Series}
    return encoded.withColumn(text, pandas_udf(decode, "string")(ids))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece token ids, with proof that they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(load_table(spark, folder, "documents"), model, keep=["doc_id"])
