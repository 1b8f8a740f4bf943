import re
from datetime import datetime

import pytest

from tests.helpers import assert_same, collect_dicts, rows
from tests.llm.documents import make_documents_df, make_edge_case_rows
from wattsite.errors import InvalidOptionsError
from wattsite.llm.feistel import FeistelCipher
from wattsite.llm.pii import pseudonymize, with_pseudonyms

# The key and all personal data and credentials in this file are synthetic test data.
KEY = b"made-up key"
PII_SAMPLES = {
    "Jo.Doe-7@mail.example.com": "email",
    "ñandú.3@example.org": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "+1 (555) 555-0142": "phone",
    "555-555-0142": "phone",
    "+49 30 5550142": "phone",
    "203.0.113.77": "ipv4",
    "2001:db8:0:0:0:ff00:42:8329": "ipv6",
    "1984-02-29": "date",
}
NON_PII_TEXT = "4111111111111112 GB00WEST12345698765432 666-45-6789 300.1.2.3 1.2.3.4.5 2023-02-30 version 4.0 at 12:30 a@b"


def run_pseudonymize(spark, texts, key=KEY):
    return sorted(
        collect_dicts(pseudonymize(make_documents_df(spark, enumerate(texts)), key)),
        key=lambda row: row["doc_id"],
    )


def shape(text):
    return [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    ]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_keyed_permutation(size):
    encrypted = [
        FeistelCipher(KEY).number(value, size, "tweak") for value in range(size)
    ]
    decrypted = [
        FeistelCipher(KEY, inverse=True).number(value, size, "tweak")
        for value in encrypted
    ]
    assert sorted(encrypted) == decrypted == [*range(size)]
    assert size < 10 or encrypted != [
        FeistelCipher(b"other").number(value, size, "tweak") for value in range(size)
    ]


def test_pseudonyms_preserve_format_and_valid_checksums(spark):
    pseudonyms = {}
    for (value, kind), row in zip(
        PII_SAMPLES.items(),
        run_pseudonymize(spark, [f"Für 🔋 ({value}), ok." for value in PII_SAMPLES]),
    ):
        assert row["findings"] == [{"kind": kind, "start": 7, "end": 7 + len(value)}]
        pseudonym = pseudonyms[value] = (
            row["text"].removeprefix("Für 🔋 (").removesuffix("), ok.")
        )
        assert pseudonym != value and shape(pseudonym) == shape(value)

    card = pseudonyms["4111111111111111"]
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        sum(sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card))
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert pseudonyms["4111 1111 1111 1111"].replace(" ", "") == card
    assert re.sub(r"\D", "", pseudonyms["+1 (555) 555-0142"]) == "1" + pseudonyms[
        "555-555-0142"
    ].replace("-", "")


def test_date_pseudonyms_match_across_formats_and_differ_across_keys(spark):
    format_by_text = {
        f"{datetime(1984, 11, 23):{fmt}}": fmt
        for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y")
    }
    dates, other_key_dates = (
        set(
            map(
                datetime.strptime,
                (row["text"] for row in run_pseudonymize(spark, format_by_text, key)),
                format_by_text.values(),
            )
        )
        for key in (KEY, b"another made-up key")
    )
    assert (
        len(dates) == len(other_key_dates) == 1
        and len(dates | other_key_dates | {datetime(1984, 11, 23)}) == 3
    )


def test_undo_restores_original_text(spark):
    secret = "0123456789abcdef0123456789abcdef"
    text = "word " * 100_000 + " and ".join(PII_SAMPLES) + f' token = "{secret}"'
    docs = make_documents_df(spark, [(1, text)])
    ((_, pseudonymized_text, findings),) = rows(pseudonymize(docs, KEY))
    assert len(findings) == len(PII_SAMPLES) + 1 and not any(
        value in pseudonymized_text for value in [*PII_SAMPLES, secret]
    )
    assert rows(
        pseudonymize(pseudonymize(docs, KEY), KEY, undo=True).select("text")
    ) == [(text,)]


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    data = [
        (1, NON_PII_TEXT),
        (2, "1" * 100_000),
        (3, "a@" * 50_000),
        *make_edge_case_rows(),
    ]
    docs = make_documents_df(spark, data)
    assert_same(pseudonymize(docs, KEY), [(*row, []) for row in data])
    assert_same(with_pseudonyms(docs, KEY), rows(docs))


def test_handles_empty_table_and_rejects_invalid_options(spark):
    docs = make_documents_df(spark, [])
    assert rows(pseudonymize(docs, KEY)) == []
    for options in ({"key": b""}, {"key": KEY, "kinds": ["shoe size"]}):
        with pytest.raises(InvalidOptionsError):
            pseudonymize(docs, **options)
