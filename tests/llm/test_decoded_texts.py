"""The round trip is judged from the token ids of whole texts."""

import os

import numpy as np

from spendmap.llm.sentence_pieces import PieceCodec


def test_wrong_ids_of_a_known_word_are_noticed():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = PieceCodec(file.read())
    texts = ["one two", "déjà 漢字 😀\n two", "one"]
    assert codec.encode(texts)[2] == [True, True, True]
    place = codec.starts[codec.words["▁two"]]
    codec.ids = np.array(codec.ids)
    codec.ids[place] = codec.ids[codec.starts[codec.words["▁one"]]]
    assert codec.encode(texts)[2] == [False, False, True]
