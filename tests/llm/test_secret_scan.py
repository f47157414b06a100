"""Secret scans on short texts. All secrets here are made up for these tests."""

import pytest

from wattline.llm import secret_scan

KEY = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda"


def spans(text):
    return [(x["kind"], text[x["start"]:x["end"]]) for x in secret_scan.findings(text)]


@pytest.mark.parametrize(("text", "want"), [
    (f'é token = "{KEY}" x', [("assign", f'token = "{KEY}'), ("hex", KEY)]),
    ("PASSWD:hunter2hunter2 API-key=abcdefgh apikey=abcdefgh", [("assign", "PASSWD:hunter2hunter2"), ("assign", "apikey=abcdefgh")]),
    ("token=secret:abcdefghij", []),  # the first match takes both words and is too short
    ("AKIA12345678901 AKIA123456789012", [("access", "AKIA123456789012")]),
    ("a" * 31 + " " + "b" * 32 + "g", [("hex", "b" * 32)]),
    ("paſsword=abcdefgh", []),
])
def test_plain_patterns(text, want):
    assert spans(text) == want


@pytest.mark.parametrize(("text", "want"), [
    ("db_pwd = 'tr0ub4dor and 3'", ["tr0ub4dor and 3"]),
    ('{"signingKey": {"privateKey": "Zm9vYmFyYmF6cXV4"}}', ["Zm9vYmFyYmF6cXV4"]),
    ('DEFAULT = "9vYmFyYmF6cXV4"\nOTHER = "7vYmFyYmF6cXV4"\nfallback = DEFAULT\nconnect(user=name, passphrase=fallback)', ["9vYmFyYmF6cXV4"]),
    ("export CLIENT_CREDENTIALS=ab12cd34ef\nSHELL=zsh-5.9-long", ["ab12cd34ef"]),
    ('credential: str = "correct-horse-7"', ["correct-horse-7"]),
    ('password_file = "/etc/keys/main.txt"\npublic_key = "AAAAB3NzaC1yc2E"\npwd = "${DB_PASSWORD}"\npwd2 = "changeme1234"', []),
    ("The key: a plain sentence with 12 words that goes on and on.\nPass: no", []),
])
def test_literals_count_by_the_name_they_are_given_to(text, want):
    assert [x for kind, x in spans(text) if kind == "literal"] == want


def test_long_texts_take_linear_time():
    for text in ('a="' * 300_000, "x" * 3_000_000, "password " + " " * 2_000_000, "a=b\n" * 300_000, "a.b-" * 500_000, "f" * 31 + "g" * 9 + "'" * 999_999):
        secret_scan.findings(text)


def test_table_of_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "pwd='abcdefghijkl1'", 1), (3, "pwd='abcdefghijkl1'", 1)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, findings int"))
    assert sorted((r["doc_id"], len(r["findings"])) for r in found.collect()) == [(1, 0), (2, 0), (3, 1), (3, 1)]
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
