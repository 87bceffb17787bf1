"""Test that PII surrogates preserve entity kind, format and identity. All names, numbers and credentials are fake."""

import random
import re
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan
from townsift.llm import surrogates
from townsift.llm.entities import build_entity_pattern
from townsift.llm.names import GIVEN_NAMES
from townsift.llm.pii import replace_personal_data
from townsift.llm.queries import read_corpus_table, surrogate_texts

# Each entry is (mention, entity kind, regex that the surrogate must match).
MENTIONS = [
    ("für.34@mail7.example.com", "email", r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"),
    ("ivan@почта.рф", "email", r"[a-z]{4}@[а-я]{5}\.рф"),
    ("+1 (017) 555-7713", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("+44 20 7946 0958", "phone", r"\+44 \d\d \d{4} \d{4}"),
    ("4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("5555555555554444", "card", r"55\d{14}"),
    ("GB82 WEST 1234 5698 7654 32", "iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    ("078-05-1120", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("192.0.2.17", "ipv4", r"\d+(\.\d+){3}"),
    ("2001:db8::8a2e:7334", "ipv6", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}"),
    ('token = "04dbebab91ab85687d33"', "secret", r'token = "[0-9a-f]{20}"'),
    ("password: Xy7zzzzzz9", "secret", r"password: [A-Z][a-z]\d[a-z]{6}\d"),
    ("020 7946 0958", "phone", r"0\d\d \d{4} \d{4}"),
    ("12 High Street", "address", r"[1-9]\d [A-Z][a-z]+ Street"),
    ("LS1 4AB", "postcode", r"[A-Z]{2}\d \d[A-Z]{2}"),
]
TEXTS = {
    100: "Mary Okonkwo-Hale met Dr. Hale and John Hale. Ms. Okonkwo-Hale left; MARY and John stayed. A hale day.",
    101: "Ольга Петрова и Иван Петров, Νίκος Παππάς",
    102: "Call 017.555.7713 or write to FÜR.34@MAIL7.EXAMPLE.COM, card 4111-1111-1111-1111.",
    103: f"{generate_text('long', 20_000)} 192.0.2.17",
    104: "Version 1.2.3.4.5 of 2025-03-03 has pi = 3.14159265358979323, and Mary's 1,000 tokens cost 12:30.",
    105: "Event at 1700000000123456 and build 20250303120000, not 4111 1111 1111 1112 or GB00 WEST 1234 5698 7654 32",
    106: "Under the Apache License, Version 2.0. Small Print follows in small print. SMALL PRINT. Word Word Word",
    107: "Ab+" * 200_000,
    110: "Priya Sharma and Mohammed Khan met Oliver Brown and Sophia Jones in a brown room",
    111: "JOHN SMITH",
    112: "Smith, John",
    113: "John van der Berg",
    114: "PRIYA RAO wrote to Haddad, Mohammed",
    115: "Mary Smith left when Amanda came",
    116: "Dear Ms. Priya Sharma and Mr. Oliver Stone, meet Ms. Ingrid Lund",
    117: "Иван Петров и Ольга Петрова видели Ивана Петрова",
    118: "周末王小明 13812345678，王小明说",
    119: "Prices rose and rose, said Rose Tyler.",
}
UNLISTED_NAMES = {
    "given": "Aisha Bjorn Chinedu Dolores Eamon Fatima Giulia Hiroshi Kwame Leilani Mateusz Niamh Rajesh Søren Yusuf",
    "family": "Abara Bianchi Castillo Dubois Eriksson Fujimoto Green Hall Kowalski Nguyen O'Neill Patel Wood Yilmaz",
}


def replaced(spark, rows, key="key"):
    docs_df = create_corpus_df(spark, rows).selectExpr("*", "1 AS entity_kinds")
    return check_and_drop_extra_columns(replace_personal_data(docs_df, key)).to_pylist()


def is_valid_card_number(text):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", text))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return luhn_sum % 10 == 0 and 3 <= digits[-1] <= 6


@pytest.fixture(scope="module")
def rows(spark):
    mentions = [
        (doc_id, f"a {mention}!") for doc_id, (mention, _, _) in enumerate(MENTIONS)
    ]
    return replaced(
        spark, [*mentions, *mentions, *TEXTS.items(), *make_edge_case_rows()]
    )


@pytest.fixture(scope="module")
def texts(rows):
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize("number", range(len(MENTIONS)))
def test_replaces_each_entity_kind_preserving_format(rows, number):
    mention, kind, pattern = MENTIONS[number]
    row, duplicate = (row for row in rows if row["doc_id"] == number)
    assert row == duplicate and row["entity_kinds"] == [kind]
    assert re.fullmatch(f"a {pattern}!", row["text"]) and mention not in row["text"]


def test_check_digits_and_ip_addresses_are_valid(texts):
    assert is_valid_card_number(texts[4]) and is_valid_card_number(texts[5])
    iban = texts[6][2:-1].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [ip_address(texts[doc_id][2:-1]).version for doc_id in (8, 9)] == [4, 6]


def test_name_surrogates_preserve_gender_script_and_coreference(texts):
    pattern = r"(\w+) (\w+-\w+) met Dr\. (\w+) and (\w+) \3\. Ms\. \2 left; (\w+) and \4 stayed\. A hale day\."
    female_name, _, surname, male_name, uppercase_name = re.fullmatch(
        pattern, texts[100]
    ).groups()
    assert (
        female_name in set(GIVEN_NAMES["latin", "female"]) - {"Mary"}
        and uppercase_name == female_name.upper()
    )
    assert (
        male_name in set(GIVEN_NAMES["latin", "male"]) - {"John"} and surname != "Hale"
    )
    pattern = r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов, (\w+) [Α-Ω][α-ω]+ος"
    name_list_keys = [("cyrillic", "female"), ("cyrillic", "male"), ("greek", "male")]
    for name, list_key in zip(
        re.fullmatch(pattern, texts[101]).groups(), name_list_keys
    ):
        assert name in GIVEN_NAMES[list_key] and name not in TEXTS[101]


@pytest.mark.parametrize(
    ("number", "form"),
    [
        (110, "N N and N N met N N and N N in a brown room"),
        (111, "([A-ZÀ-Ü]+) ([A-ZÀ-Ü]+)"),
        (112, "N, N"),
        (113, "N van der N"),
        (114, "([A-ZÀ-Ü]+) ([A-ZÀ-Ü]+) wrote to N, N"),
        (115, "N N left when Amanda came"),
        (117, r"(\w+[^а]) (\w+ов) и (\w+а) \2а видели \1а \2а"),
        (118, r"周末(\w{3}) (13\d{9})，\1说"),
        (119, r"Prices rose and rose, said N N\."),
    ],
)
def test_detects_names_in_varied_formats_and_assigns_distinct_surrogates(
    texts, number, form
):
    names = re.fullmatch(form.replace("N", "([A-Z][a-zà-ü]+)"), texts[number]).groups()
    assert len(set(names)) == len(names) and not set(names) & set(
        re.findall(r"\w+", TEXTS[number] + " 王小明")
    )


def test_infers_gender_of_unlisted_names_from_titles(texts):
    names = re.fullmatch(
        r"Dear Ms\. (\w+) \w+ and Mr\. (\w+) \w+, meet Ms\. (\w+) \w+", texts[116]
    ).groups()
    assert all(
        name in GIVEN_NAMES["latin", gender]
        for name, gender in zip(names, ["female", "male", "female"])
    )
    assert texts[110].startswith(names[0]) and texts[114].startswith(names[0].upper())


def test_detects_unlisted_names_with_high_recall_and_few_false_positives(
    spark, data_root
):
    rng = random.Random(0)
    rows = []
    injected_names = {}
    for doc in read_corpus_table(
        spark, str(data_root / "sf0.01"), "documents"
    ).collect():
        words = f"{doc.text} a green hall of wood".split(" ")
        if doc.doc_id % 10 == 0:
            injected_names[doc.doc_id] = [
                rng.choice(names.split()) for names in UNLISTED_NAMES.values()
            ]
            words.insert(
                rng.randrange(len(words)), " ".join(injected_names[doc.doc_id])
            )
        rows.append((doc.doc_id, " ".join(words)))
    results_by_id = {row["doc_id"]: row for row in replaced(spark, rows)}
    true_positives = sum(
        not set(name) & set(results_by_id[doc_id]["text"].split())
        for doc_id, name in injected_names.items()
    )
    false_positives = sum(
        "name" in row["entity_kinds"]
        for doc_id, row in results_by_id.items()
        if doc_id not in injected_names
    )
    assert true_positives >= 0.9 * len(
        injected_names
    ) and false_positives <= 0.01 * len(rows)


def test_many_surrogates_in_one_document_do_not_collide_with_each_other_or_unchanged_words(
    spark,
):
    words = [f"Q{generate_text(n, 4).replace(' ', '')}" for n in range(4_000)]
    unchanged_words = GIVEN_NAMES["latin", "female"] + GIVEN_NAMES["latin", "male"]
    text = "; ".join([*map(" ".join, zip(words[::2], words[1::2])), *unchanged_words])
    (row,) = replaced(spark, [(1, text)])
    output_words = re.findall(r"\w+", row["text"])
    assert output_words[4_000:] == unchanged_words and len(
        set(output_words) - set(words)
    ) == len({*words, *unchanged_words})


def test_raises_when_surrogate_attempts_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="more entities"):
        replaced(
            spark, [(1, " ".join(f"{a}@{b}.io" for a in range(10) for b in range(10)))]
        )


def test_surrogates_are_consistent_across_formats_and_documents(texts):
    phone = ".".join(re.findall(r"\d{3,}", texts[2]))
    email = texts[0][2:-1].upper()
    card = texts[4][2:-1].replace(" ", "-")
    assert texts[102] == f"Call {phone} or write to {email}, card {card}."
    assert texts[103] == TEXTS[103].replace("192.0.2.17", texts[8][2:-1])


def test_pii_free_and_edge_case_rows_are_unchanged(rows):
    unchanged_rows = [
        (row["doc_id"], row["text"]) for row in rows if not row["entity_kinds"]
    ]
    assert sorted(unchanged_rows, key=str) == sorted(
        [*make_edge_case_rows(), *((n, TEXTS[n]) for n in range(104, 108))], key=str
    )


def test_surrogates_in_small_value_space_are_unique_and_disjoint_from_originals(
    spark, as_if_large
):
    emails = [f"{a}@{b}.io" for a in range(10) for b in range(8)]
    rows = replaced(spark, [*enumerate(emails), *[(0, emails[0])] * 40])
    pairs = {(row["doc_id"], row["text"]) for row in rows}
    assert len(pairs) == len({text for _, text in pairs} - set(emails)) == len(emails)


def test_surrogates_depend_on_key_and_empty_input_returns_no_rows(spark, texts):
    assert replaced(spark, [(8, "a 192.0.2.17!")], "another key")[0]["text"] != texts[8]
    assert_rows(replace_personal_data(create_corpus_df(spark, []), "key"), [])


def test_query_replaces_all_injected_pii_without_python_udfs(spark, data_root, caplog):
    data_dir = str(data_root / "sf0.01")
    result_df = surrogate_texts(spark, data_dir)
    assert (
        not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
        and "is not set" in caplog.text
    )
    output_texts = {row.doc_id: row.text for row in result_df.collect()}
    pii_pattern = re.compile(
        r"(?i)\w+@\S+\.com|\d{3}-\d{4}|\d{16}|\d+(?:\.\d+){3}|[0-9a-f]{40}"
    )
    for doc in read_corpus_table(spark, data_dir, "documents").collect():
        values = [
            value
            for value in pii_pattern.findall(doc.text)
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert not any(value in output_texts[doc.doc_id] for value in values) and (
            values or output_texts[doc.doc_id] == doc.text
        )


def test_api_key_with_non_ascii_suffix_is_fully_matched_in_linear_time(spark):
    api_keys = ["sk-0123456789abcdefé", "sk-" * 300_000 + "é"]
    matches = F.regexp_extract_all("text", F.lit(build_entity_pattern()), 0)
    assert_rows(
        create_corpus_df(spark, list(enumerate(api_keys))).select(
            matches == F.array("text")
        ),
        [(True,)] * 2,
    )
