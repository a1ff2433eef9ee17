"""Tests for BPE parity with the `tokenizers` library and for token store round trips."""

import json
import random
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chartcue.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from chartcue.llm.tokens import rans
from chartcue.llm.tokens.bpe import (
    BpeTokenizer,
    with_decoded_text,
    with_round_trip,
    with_token_ids,
)
from chartcue.llm.tokens.library import HuggingFaceTokenizer
from chartcue.llm.tokens.merge_tree import MergeTable, merge_words
from chartcue.llm.tokens.pieces import encode_texts
from chartcue.llm.tokens.spec import (
    supports_piecewise_encoding,
    read_tokenizer,
    tokenizer_path,
)
from chartcue.llm.tokens.store import read_token_store, tokenize, write_token_store
from tests.llm.corpora import random_text, collect_and_check_extras
from tests.support.compare import assert_same_rows

# Synthetic text fragments chosen to exercise tokenizer edge cases.
PIECES = [
    *(
        "a",
        "The",
        "it's",
        "'LL",
        "7",
        "42",
        ".",
        ",",
        "!?",
        "'",
        "<|endoftext|>",
        "<|",
        "|>",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\0",
    ),
    *(
        "é",
        "e\u0301",
        "\u0301",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "ǅ",
        "Ж",
        "中文",
        "한",
        "½",
        "😀",
        "\ufeff",
    ),
    *('"', "#", "$$", "%", "&", "(", ")", "*", "+", "-", ":", ";", "=", "?", "\nWord"),
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
ROWS = [
    (7, random_text(1, 30_000)),
    (-2, "Hello, world.\n<|endoftext|> Again"),
    (3, None),
    (4, ""),
    (5, "repeated row"),
    (5, "repeated row"),
    (None, "no id"),
    *((100 - n, random_text(n, n)) for n in range(40)),
]


def make_edge_case_texts():
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(4000)]
    return [
        *texts,
        "a" * 700,
        "ab" * 300 + "!" * 257,
        "".join(map(chr, range(1, 0x530))),
    ]


def unpacked(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def both(request):
    path = tokenizer_path(request.param)
    return BpeTokenizer.from_file(path), Tokenizer.from_file(path)


class TestBpe:
    @pytest.mark.parametrize("piecewise", [True, False])
    def test_encode_matches_reference(self, both, piecewise):
        (bpe, reference), texts = both, make_edge_case_texts()
        batches = encode_texts(
            [pa.array(texts[:99]), pa.array(texts[99:])], bpe.encode, piecewise
        )
        actual = [unpacked(ids) for batch in batches for ids in batch.to_pylist()]
        for text, ids in zip(texts, actual, strict=True):
            assert ids == reference.encode(text, add_special_tokens=False).ids, repr(
                text
            )

    def test_decode_matches_reference_for_arbitrary_ids(self, both):
        (bpe, reference), rng = both, random.Random(0)
        candidate_ids = [*range(100, 260), *range(49_400, 49_410), 50_256, 60_000]
        rows = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(2000)]
        decoded = bpe.decode(pa.array([np.array(ids, "<u4").tobytes() for ids in rows]))
        assert decoded.to_pylist() == [
            reference.decode(ids, skip_special_tokens=False) for ids in rows
        ]

    def test_encodes_and_decodes_documents(self, corpus, both):
        bpe, reference = both
        actual_df = with_decoded_text(with_token_ids(corpus(ROWS), bpe), bpe)
        encoded = [
            reference.encode(text or "", add_special_tokens=False).ids
            for _, text in ROWS
        ]
        expected = [
            (
                doc_id,
                np.array(ids, "<u4").tobytes(),
                reference.decode(ids, skip_special_tokens=False),
            )
            for (doc_id, _), ids in zip(ROWS, encoded)
        ]
        assert_same_rows(
            collect_and_check_extras(actual_df, "doc_id", "token_ids", "decoded"),
            expected,
        )
        round_trip_df = with_round_trip(corpus(ROWS), bpe).filter(
            "n_tokens * 4 = length(token_ids)"
        )
        assert_same_rows(
            collect_and_check_extras(round_trip_df, "doc_id", "token_ids", "decoded"),
            expected,
        )
        assert with_decoded_text(with_token_ids(corpus([]), bpe), bpe).collect() == []

    def test_merges_lowest_rank_first_with_leftmost_tiebreak(self):
        table = MergeTable([(2, 3, 10), (1, 2, 11), (1, 1, 12), (12, 1, 13)])
        words = np.array([1, 2, 3, 1, 1, 1, 1, 1, 2]), np.array([0, 3, 3, 8, 9])
        ids, offsets = merge_words(*words, table)
        assert ids.tolist() == [1, 10, 12, 13, 2] and offsets.tolist() == [
            0,
            2,
            2,
            4,
            5,
        ]

    def test_batch_encoding_matches_single_text_encoding(self, both):
        (bpe, _), texts = both, make_edge_case_texts()[-300:]
        unbatched = [bpe.encode([text])[0].as_py() for text in texts]
        assert bpe.encode(texts * 20).to_pylist() == unbatched * 20

    def test_encodes_very_long_words_without_splitting(self, both):
        (bpe, reference), rng = both, random.Random(0)
        words = [
            "a" * 100_001,
            "".join(rng.choices("etaoinshré", k=100_000)),
            "=-" * 32_768,
        ]
        expected = [
            reference.encode(word, add_special_tokens=False).ids for word in words
        ]
        assert list(map(unpacked, bpe.encode(words).to_pylist())) == expected

    def test_unsupported_spec_disables_piecewise_encoding_and_raises(self):
        spec = json.loads(read_tokenizer(tokenizer_path(BYTE_TOKENIZER)))
        assert supports_piecewise_encoding(spec)
        spec["pre_tokenizer"]["add_prefix_space"] = True
        assert not supports_piecewise_encoding(spec)
        with pytest.raises(ValueError, match="supported"):
            BpeTokenizer(spec)


class TestRans:
    IDS = np.random.default_rng(0).zipf(1.3, 50_001) % 5000
    TABLE = rans.FrequencyTable.from_counts(np.bincount(IDS))

    @pytest.mark.parametrize("count", [0, 1, 383, 384, 385, 3072, 50_001])
    def test_round_trip(self, count):
        block = rans.EncodedBlock(
            rans.encode(self.IDS[:count], self.TABLE, 8), self.TABLE
        )
        assert np.array_equal(block.decode(), self.IDS[:count])

    @pytest.mark.parametrize("counts", [[0, 9], [1, 10**15], [1] * 60_000])
    def test_extreme_frequencies(self, counts):
        table = rans.FrequencyTable.from_counts(np.array(counts))
        ids = np.resize(np.flatnonzero(counts), 3000)
        assert np.array_equal(
            rans.EncodedBlock(rans.encode(ids, table), table).decode(), ids
        )

    def test_encoded_size_is_close_to_entropy(self):
        probabilities = np.bincount(self.IDS)[self.IDS] / len(self.IDS)
        assert (
            len(rans.encode(self.IDS, self.TABLE))
            < 1.05 * -np.log2(probabilities).sum() / 8
        )

    def test_decoding_can_start_at_any_checkpoint(self):
        block = rans.EncodedBlock(rans.encode(self.IDS, self.TABLE, 32), self.TABLE)
        reversed_segments = [
            block.decode_segment(i) for i in reversed(range(block.segments))
        ]
        assert block.segments == 5 and np.array_equal(
            np.concatenate(reversed_segments[::-1]), self.IDS
        )
        assert np.array_equal(block.decode(24_000, 25_000), self.IDS[24_000:25_000])

    def test_detects_corruption_and_frequency_table_mismatch(self):
        payload = rans.encode(self.IDS, self.TABLE)
        # Deliberately corrupted test blocks: bit-flipped, truncated and empty.
        flipped = payload[:5000] + bytes([payload[5000] ^ 1]) + payload[5001:]
        for corrupted in (flipped, payload[:-1], b""):
            with pytest.raises(rans.CorruptTokensError, match="checksum"):
                rans.EncodedBlock(corrupted, self.TABLE)
        with pytest.raises(rans.CorruptTokensError, match="table"):
            rans.EncodedBlock(payload, rans.FrequencyTable([rans.TOTAL_FREQUENCY]))


class TestStore:
    @pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
    def test_piecewise_encoding_matches_full_text_encoding(self, name):
        tokenizer_json = read_tokenizer(tokenizer_path(name))
        texts = make_edge_case_texts()
        texts += [f" a{char}b" for char in map(chr, range(0x530))]
        encode = partial(HuggingFaceTokenizer(tokenizer_json).encode, id_bytes=4)
        (actual,) = encode_texts([pa.array(texts)], encode, piecewise=True)
        expected = Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
        assert list(map(unpacked, actual.to_pylist())) == [
            encoding.ids for encoding in expected
        ]

    def test_round_trip_orders_documents_by_id(self, spark, corpus, tmp_path):
        path = tokenizer_path(BYTE_TOKENIZER)
        tokens_df = tokenize(corpus(ROWS), path, end_id=2, id_bytes=2)
        write_token_store(tokens_df, str(tmp_path), id_bytes=2, block_tokens=300)

        reference = Tokenizer.from_file(path)
        expected = []
        offset = 0
        for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
            ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
            expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
            offset += len(ids)
        assert_same_rows(read_token_store(spark, str(tmp_path)).collect(), expected)
        files = sorted(Path(tmp_path, "blocks").glob("*.parquet"))
        stored_doc_ids = [
            n
            for file in files
            for ids in pq.read_table(file)["doc_ids"].to_pylist()
            for n in ids
        ]
        assert len(files) == 3 and stored_doc_ids == [row[0] for row in expected]

        files[0].unlink()
        with pytest.raises(rans.CorruptTokensError, match="manifest"):
            read_token_store(spark, str(tmp_path))

    @pytest.mark.parametrize("rows", [[], [(1, None)]])
    def test_round_trip_without_tokens(self, spark, tmp_path, rows):
        write_token_store(
            spark.createDataFrame(rows, "doc_id long, token_ids binary"), str(tmp_path)
        )
        assert_same_rows(
            read_token_store(spark, str(tmp_path)).collect(),
            [(1, 0, 0, b"")] * len(rows),
        )
