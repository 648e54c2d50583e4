import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from martwright.llm import queries
from martwright.llm.pii import pseudonymise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted

# All values are synthetic or are published examples of their formats.
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
        "6" + "0" * 17 + "4",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+4930901820"],
    "ipv4": ["192.0.2.17", "255.255.10.0"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024"],
    "email": [
        "Ann.Example+7@example.org",
        "ann.example+7@example.org",
        "zoé.12@mail3.example.com",
    ],
}
INVALID_PII = (
    "4111111111111112 x4111111111111111 DE88370400440532013000 666-45-6789 "
    "256.0.2.17 1.2.3.4.5 01.2.3.4 2023-02-29 1850-01-01"
)


def passes_luhn(value):
    digits = [int(digit) for digit in re.sub(r"\D", "", value)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    )


def get_pseudonyms(spark, values, key="test key"):
    scrubbed = collect_sorted(
        pseudonymise(make_documents_df(spark, make_document_rows(values)), key),
        "doc_id",
        "text",
    )
    return dict(zip(values, (text for _, text in scrubbed)))


def test_pseudonyms_are_valid_and_preserve_format(spark):
    pseudonyms = get_pseudonyms(
        spark, [value for values in VALID_PII.values() for value in values]
    )
    assert all(
        value != pseudonym and shape(value) == shape(pseudonym)
        for value, pseudonym in pseudonyms.items()
    )
    cards, ibans, ssns, phones, addresses, dates, emails = (
        [*map(pseudonyms.get, values)] for values in VALID_PII.values()
    )
    assert all(map(passes_luhn, cards)) and cards[0] == cards[1].replace(" ", "")
    for iban in (iban.replace(" ", "") for iban in ibans):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in ssns
    )
    assert re.sub(r"\D", "", phones[0]) == "1" + phones[1].replace("-", "")
    assert all(map(ipaddress.IPv4Address, addresses))
    assert (
        len(set(map(datetime.strptime, dates, ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"])))
        == 1
    )
    assert emails[0].lower() == emails[1] and emails[1].endswith("@example.org")


def test_pseudonyms_are_collision_free_and_key_dependent(spark):
    emails = [
        f"{letter}{digit}@example.org"
        for letter in "abcdefghijklmnopqrstuvwxyz"
        for digit in range(10)
    ]
    days = [str(date(2020, 1, 1) + timedelta(offset)) for offset in range(1000)]
    pseudonyms = get_pseudonyms(spark, emails + days)
    assert sorted(pseudonyms[email] for email in emails) == emails
    assert len({pseudonyms[day] for day in days}) == len(days)
    assert (
        sum(
            pseudonyms[day] == other
            for day, other in get_pseudonyms(spark, days, "other key").items()
        )
        < 3
    )


def test_pseudonyms_are_consistent_across_documents_and_other_text_is_unchanged(spark):
    texts = [f"😀 {INVALID_PII} (192.0.2.17), 192.0.2.17.", "192.0.2.17\n"]
    docs = with_conflicting_columns(
        make_documents_df(spark, make_document_rows(texts) + EDGE_CASE_ROWS)
    )
    results = pseudonymise(docs, "test key").collect()
    by_id = {row.doc_id: row for row in results}
    expected = [text.replace("192.0.2.17", by_id[1].text.strip()) for text in texts]
    assert expected != texts
    assert sort_rows(
        (row.doc_id, row.text, row.source) for row in results
    ) == sort_rows(make_document_rows(expected) + EDGE_CASE_ROWS)
    assert by_id[0].replaced == [
        ("ipv4", *match.span()) for match in re.finditer(r"192\.0\.2\.17", texts[0])
    ]
    assert by_id[900].replaced == []
    assert_conflicting_columns_preserved(results)


def test_job_replaces_pii_in_sample(spark, data_root):
    scrubbed = dict(
        collect_sorted(
            queries.pseudonymised_texts(spark, str(data_root / "sf0.01")),
            "doc_id",
            "text",
        )
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    changed_count = 0
    for doc_id, text, _ in read_sample_rows(data_root, "sf0.01"):
        values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in scrubbed[doc_id] for value in values)
        assert pii_pattern.sub("", text) == pii_pattern.sub("", scrubbed[doc_id])
        assert (text != scrubbed[doc_id]) == bool(values)
        changed_count += bool(values)
    assert changed_count > 10


def test_job_requires_secret_key_on_cluster(spark, tmp_path, monkeypatch):
    make_documents_df(spark, make_document_rows(VALID_PII["email"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    scrubbed = collect_sorted(
        queries.pseudonymised_texts(spark, str(tmp_path), "test key"), "doc_id", "text"
    )
    assert [text for _, text in scrubbed] == list(
        get_pseudonyms(spark, VALID_PII["email"]).values()
    )
    with pytest.raises(RuntimeError, match="secret key"):
        queries.pseudonymised_texts(spark, str(tmp_path))


def test_empty_table(spark):
    assert get_pseudonyms(spark, []) == {}
