"""Test that pseudonyms preserve format and validity, are deterministic, and reverse with the key.

All names, addresses and numbers here are synthetic test data.
"""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

from pyspark.sql import functions as F

from platemap.llm import pii, queries
from platemap.llm.feistel import permute
from platemap.llm.inputs import KEY_SETTING, read_table
from tests.llm.documents import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    table,
)

SECRET_KEY = "a key for the tests"


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(number):
    compact = number.replace(" ", "")
    return (
        int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4])) % 97
        == 1
    )


def character_format(value):
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in value]


PII_CASES = [
    (
        "email",
        "Zoé.smith42@mail.example.com",
        lambda value: value.endswith("@mail.example.com"),
    ),
    ("phone", "+1 (017) 555-7713", lambda value: value.startswith("+1 ")),
    ("phone", "+44 20 7946 0958", lambda value: value.startswith("+44 ")),
    ("phone", "202-555-0143", bool),
    ("account", "4111 1111 1111 1111", passes_luhn),
    ("account", "378282246310005", passes_luhn),
    ("account", "4111111111111112", lambda value: not passes_luhn(value)),
    ("iban", "DE89 3704 0044 0532 0130 00", is_iban),
    ("iban", "GB82WEST12345698765432", is_iban),
    (
        "social_security",
        "219-09-9999",
        re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match,
    ),
    ("ip_address", "203.0.13.255", ip_address),
    ("date", "2000-02-29", date.fromisoformat),
    ("date", "12/31/1980", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    ("date", "31.12.1980", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    ("date", "31/12/1980", lambda value: datetime.strptime(value, "%d/%m/%Y").day > 12),
    ("date", "12-31-1980", lambda value: datetime.strptime(value, "%m-%d-%Y").day > 12),
    ("date", "7/4/1976", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    ("date", "3.10.1990", lambda value: datetime.strptime(value, "%d.%m.%Y")),
]


def pseudonymize_and_restore(spark, texts, key=SECRET_KEY):
    result = pii.pseudonymize(table(spark, enumerate(texts)), key)
    return sorted(
        result.withColumn("restored", pii.restore(F.col("text"), key)).collect()
    )


def test_feistel_network_is_invertible_permutation(spark):
    domain = [
        (list(digits),) for digits in product(range(3), range(10), range(1), range(7))
    ]
    radices = F.lit([3, 10, 1, 7])
    key = F.lit(SECRET_KEY)
    permuted = spark.createDataFrame(domain, "digits array<int>").withColumn(
        "image", permute(F.col("digits"), radices, key)
    )
    rows = permuted.withColumn(
        "back", permute(F.col("image"), radices, key, inverse=True)
    ).collect()
    assert sorted((row.image,) for row in rows) == domain
    assert all(row.back == row.digits for row in rows)
    assert sum(row.image == row.digits for row in rows) < 8


def test_preserves_format_and_validity_for_each_pii_type(spark):
    texts = [f"See ({value}). Or {value}!! 🙂" for _, value, _ in PII_CASES]
    for row, text, (pii_type, value, is_valid) in zip(
        pseudonymize_and_restore(spark, texts), texts, PII_CASES
    ):
        pseudonym = row.pseudonyms[0].pseudonym
        assert row.pseudonyms == [(pii_type, pseudonym)] * 2 and pseudonym != value
        assert character_format(pseudonym) == character_format(value) and is_valid(
            pseudonym
        )
        assert (row.text, row.restored) == (text.replace(value, pseudonym), text)


def test_adjacent_values_are_replaced_independently(spark):
    values = [value for _, value, _ in PII_CASES]
    pairs = list(product(range(len(values)), repeat=2))
    rows = pseudonymize_and_restore(
        spark, values + [f"{values[a]} {values[b]}" for a, b in pairs]
    )
    for row, (a, b) in zip(rows[len(values) :], pairs):
        assert row.text == f"{rows[a].text} {rows[b].text}"
        assert row.restored == f"{values[a]} {values[b]}"


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "ann.b@example.com",
        "ANN.B@example.org",
    ]
    texts += ["1980-12-31", "12/31/1980", "+1 (202) 555-0143", "202.555.0143"]
    rows = pseudonymize_and_restore(spark, texts)
    card, dashed_card, email, upper_email, iso_date, us_date, phone, local_phone = (
        row.text for row in rows
    )
    assert card == dashed_card.replace("-", "") and email[:5] == upper_email[:5].lower()
    assert datetime.fromisoformat(iso_date) == datetime.strptime(us_date, "%m/%d/%Y")
    assert re.findall(r"\d", phone)[1:] == re.findall(r"\d", local_phone)
    assert pseudonymize_and_restore(spark, texts[:1], "another key")[0].text != card


def test_distinct_dates_get_distinct_pseudonyms(spark):
    dates = [
        str(date(1800, 1, 1) + timedelta(days))
        for days in (*range(0, 146_097, 97), 146_096)
    ]
    (row,) = pseudonymize_and_restore(spark, [" ".join(dates)])
    assert len({date.fromisoformat(day) for day in row.text.split()}) == len(dates)
    assert row.restored.split() == dates


def test_unpadded_and_day_first_dates_stay_distinct(spark):
    dates = [date(1999, 1, 1) + timedelta(days) for days in range(731)]
    formats = (
        "{0.month}/{0.day}/{0.year}",
        "{0.day}/{0.month}/{0.year}",
        "{0:%d/%m/%Y}",
    )
    date_strings = sorted({fmt.format(day) for day in dates for fmt in formats})
    (row,) = pseudonymize_and_restore(spark, [" ".join(date_strings)])
    assert len(row.pseudonyms) == len(set(row.text.split())) == len(date_strings)
    assert list(map(character_format, row.text.split())) == list(
        map(character_format, date_strings)
    )
    assert row.restored.split() == date_strings


def test_invalid_values_and_non_pii_numbers_are_unchanged(spark):
    text = "2023-02-30 256.1.1.1 1.2.3.4.5 666-12-3456 DE00370400440532013000"
    text += " 3.1415926535897932 a@b 1,250 13/13/1980 30/2/1980 0/1/1980 2023-13-01"
    assert pseudonymize_and_restore(spark, [text])[0][1:3] == (text, [])


def test_edge_case_rows_and_extra_columns_are_unchanged(spark):
    assert to_multiset(
        pii.pseudonymize(table(spark, EDGE_CASE_ROWS), SECRET_KEY)
    ) == to_multiset((*r, []) for r in EDGE_CASE_ROWS)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "7" * 200_000),
        (2, "a" * 200_000 + "@"),
        (3, "1." * 100_000),
    ]
    assert to_multiset(
        pii.with_pseudonyms(table(spark, rows), SECRET_KEY)
    ) == to_multiset((*r, *CLASHING_COLUMN_NAMES) for r in rows)
    assert pii.pseudonymize(table(spark, []), SECRET_KEY).collect() == []


def test_pii_pseudonyms_job_round_trips_without_python_udfs_or_shuffle(
    spark, medium_dir, capsys
):
    session = spark.newSession()
    session.conf.set(KEY_SETTING, SECRET_KEY)
    result = queries.pii_pseudonyms(session, medium_dir)
    result.explain()
    assert not re.search(f"Python|Arrow|Exchange|{SECRET_KEY}", capsys.readouterr().out)
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = result.withColumn(
        "restored", pii.restore(F.col("text"), SECRET_KEY)
    ).collect()
    assert {row.doc_id: row.restored for row in rows} == texts
    for row in rows:
        pii_values = re.findall(
            r"\S+@\S+|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d+\) [\d-]+", row.restored
        )
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
