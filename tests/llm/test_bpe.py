import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_same, make_df, rows
from tests.llm.documents import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)
from wattsite.errors import InvalidOptionsError
from wattsite.llm import bpe
from wattsite.llm.tokenizer_file import load_tokenizer

# Synthetic, deliberately garbled fragments for fuzzing pre-tokenization and normalization.
TEXT_FRAGMENTS = [
    *"a aa aaaa The THE 's 'S 'll ' 12 ² ½ ٣ . ... !? _".split(" "),
    *"é e\u0301 \u0301 ß ſ İ Σ ΟΔΟΣ ǅ 中文 한글 🔋 👩‍👧 \U0001fae8 \ua7c0".split(" "),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "</w>"),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
        "\u200b",
        "\ufeff",
    ),
]


def make_fuzz_texts(count):
    rng = random.Random(5)
    characters = [
        chr(code_point)
        for code_point in rng.sample([*range(0xD800), *range(0xE000, 0x20000)], 3000)
    ]
    pools = rng.choices([TEXT_FRAGMENTS, TEXT_FRAGMENTS * 40 + characters], k=count)
    return ["".join(rng.choices(pool, k=rng.randint(1, 30))) for pool in pools]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_matches_tokenizers_library(spark, tokenizer_dir, name):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    reference.no_truncation()
    reference.no_padding()
    data = [*enumerate(make_fuzz_texts(2000)), *make_edge_case_rows()]
    expected_ids = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in data
    ]
    result_df = bpe.encode_and_decode(
        make_documents_df(spark, data), load_tokenizer(f"{tokenizer_dir}/{name}")
    )
    assert_same(
        result_df,
        [
            (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected_ids
        ],
    )


def test_byte_level_round_trip_is_lossless_with_cache_disabled(
    spark, tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 0)
    tokenizer = load_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")
    data = [*enumerate(make_fuzz_texts(300)), *make_edge_case_rows(40_000)]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, data), tokenizer), tokenizer
    )
    assert_same(decoded_df, [(doc_id, text or "") for doc_id, text in data])


def test_decode_skips_null_and_unknown_token_ids(spark, tokenizer_dir):
    encoded_df = make_df(
        spark,
        [(1, None), (2, []), (None, [64, None, -1, 10**6, 65])],
        "doc_id long, token_ids array<int>",
    )
    decoded_df = bpe.decode(
        encoded_df, load_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")
    )
    assert_same(decoded_df, [(1, ""), (2, ""), (None, "ab")])


@pytest.mark.parametrize("data", [[], [(1, None)]])
def test_encodes_empty_or_null_input_without_shuffle(spark, tokenizer_dir, data):
    docs = make_df(spark, data, "doc_id long, text string")
    result_df = bpe.encode_and_decode(
        docs, load_tokenizer(f"{tokenizer_dir}/word_bpe_49k.json")
    )
    assert rows(result_df) == [(1, [], "")] * len(
        data
    ) and "Exchange" not in get_physical_plan(result_df)


def test_rejects_unsupported_options(tokenizer_dir, tmp_path):
    spec = json.loads(Path(tokenizer_dir, "byte_bpe_50k.json").read_text())
    (tmp_path / "dropout.json").write_text(
        json.dumps(spec | {"model": {"type": "BPE", "dropout": 0.1}})
    )
    with pytest.raises(InvalidOptionsError):
        load_tokenizer(f"{tmp_path}/dropout.json")
