"""Packing against a plain best-fit, and back from the sequences to every document's ids."""

import math
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from learnframe import InputError, SettingsError
from learnframe.llm import (
    SequenceLimits,
    Tokenizer,
    jobs,
    pack_documents,
    packing,
    place_pieces,
)
from learnframe.llm.kernels import word_encoding
from learnframe.llm.kernels.best_fit import SCORING_RULES, best_fit_pack
from tests.helpers import group_rows, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    frame,
    prose,
    with_conflicting_columns,
    make_rows_with_bad_ids,
)

EDGE_CASE_STRINGS = [
    *" \n\t\r\x85\xa0  　\x1c\x00",
    *"aé9.à東🙂",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(jobs.PACKING_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return tokenizer.encoder(), tokenizer.batch_encoder()


def encode_to_id_lists(encode, texts: list[str]) -> list[list[int]]:
    ids, bounds = encode(pa.array([text.encode() for text in texts]))
    return [part.tolist() for part in np.split(ids, bounds[1:-1])]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_words_encoded_once_give_the_ids_of_whole_texts(encoders, texts):
    whole, by_words = encoders
    assert isinstance(by_words, word_encoding.WordEncoder)
    assert encode_to_id_lists(by_words, texts) == list(map(whole, texts))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_batches_agree_with_single_texts_also_after_forgetting(name, monkeypatch):
    monkeypatch.setattr(word_encoding, "REMEMBERED_IDS", 10)
    tokenizer = Tokenizer.load(name)
    whole = tokenizer.encoder()
    in_batches = tokenizer.batch_encoder()
    for seed in range(3):
        texts = [prose(seed, 700), "", " Two  spaces\n"]
        assert encode_to_id_lists(in_batches, texts) == list(map(whole, texts))


@pytest.mark.parametrize("rule", SCORING_RULES)
@given(
    lengths=st.lists(st.integers(1, 22), max_size=80),
    most=st.sampled_from([1, 2, 4, 32]),
)
def test_each_item_takes_the_best_bin_with_room_under_every_limit(rule, lengths, most):
    capacity = np.array([32, most, 512])
    weights = np.array([1, 0.25, 4])
    demands = np.array([[n, 1, n * n] for n in sorted(lengths, reverse=True)]).reshape(
        -1, 3
    )
    rooms, expected = [], []
    for demand in demands:
        costs = {
            number: weights @ (terms / capacity**2)
            for number, room in enumerate(rooms)
            for terms in [
                (room - demand) ** 2 if rule == "residual_norm" else -room * demand
            ]
            if (room >= demand).all()
        }
        chosen = min(costs, key=costs.get, default=len(rooms))
        rooms += [capacity.copy()] * (not costs)
        expected.append((chosen, capacity[0] - rooms[chosen][0]))
        rooms[chosen] -= demand
    assert (
        list(zip(*best_fit_pack(demands, capacity, weights, SCORING_RULES[rule])))
        == expected
    )


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(64),
        SequenceLimits(64, documents=3, attention=1600, rule="dot_product"),
    ],
)
def test_sequences_keep_their_limits_and_give_back_every_document(
    spark, tokenizer, limits, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_POOL", 300)
    texts = {key: prose(key, key % 30) for key in range(200)}
    texts |= {
        -1: None,
        -2: prose(0, 8000),
        -3: " a" * 63,
        -4: " a" * 64,
        -5: " a" * 127,
    }
    texts |= dict.fromkeys(range(1000, 1100), "One text, a hundred times.")
    table = with_conflicting_columns(documents(spark, make_rows_with_bad_ids(texts)))
    sequences = collect_rows(pack_documents(table, tokenizer, 7, limits))

    pieces = []
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        lengths = np.array([piece["length"] for piece in sequence["pieces"]])
        assert sequence["length"] == len(ids) == lengths.sum()
        assert ([len(ids), len(lengths), lengths @ lengths] <= limits.capacity).all()
        pieces += [
            p | {"ids": ids[p["offset"] :][: p["length"]]} for p in sequence["pieces"]
        ]
    encode = tokenizer.encoder()
    per_document = group_rows(pieces, "doc_id")
    assert per_document.keys() == texts.keys()
    for key, own in per_document.items():
        ids = []
        for number, piece in enumerate(sorted(own, key=lambda piece: piece["piece"])):
            assert (piece["piece"], piece["start"]) == (number, len(ids))
            assert piece["length"] == limits.longest_piece or not number
            ids += piece["ids"]
        assert ids == [*encode(texts[key] or ""), 7]


def test_placing_keeps_other_columns_and_ignores_how_rows_lie(spark):
    rows = [(key, 0, 1 + key % 7, -1) for key in range(60)]
    types = dict.fromkeys(["doc_id", "piece", "length", "offset"], pa.int64())
    one, other = (
        place_pieces(
            with_conflicting_columns(frame(spark, rows, partitions, **types)),
            SequenceLimits(8),
        )
        for partitions in (1, 5)
    )
    assert one.columns == [
        "doc_id",
        "piece",
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    assert sorted(one.collect()) == sorted(other.collect())
    for unplaceable in [(1, 0, 9, 0), (1, 0, None, 0), (None, 0, 1, 0)]:
        with pytest.raises(InputError):
            place_pieces(frame(spark, [unplaceable], **types), SequenceLimits(8))


def test_an_empty_table_gives_no_sequences(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, 0).isEmpty()


@pytest.mark.parametrize(
    "options", [{"tokens": 0}, {"documents": 0}, {"rule": "first_fit"}]
)
def test_unusable_limits_are_refused(options):
    with pytest.raises(SettingsError):
        SequenceLimits(**options)


def test_job_has_the_tokenizers_checksums_and_little_padding(large_tables):
    path = Path(os.environ["TOKENIZER_DIR"], jobs.PACKING_VOCABULARY_FILE)
    plain = tokenizers.Tokenizer.from_file(str(path))
    ids = {
        doc["doc_id"]: [
            *plain.encode(doc["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        for doc in large_tables["documents"]
    }
    pieces = large_tables.run(jobs.packed_pieces)
    for piece in pieces:
        own = ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
    total = sum(map(len, ids.values()))
    assert sum(piece["length"] for piece in pieces) == total
    assert len(group_rows(pieces, "sequence_id")) <= 1.01 * math.ceil(total / 2048)
