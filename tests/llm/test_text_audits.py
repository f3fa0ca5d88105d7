"""Personal data against plain regular expressions, filter interactions against every order applied."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

import duckdb
from pyspark.sql import functions as F

from monthfold.llm import filter_audit, personal_data, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checksum_fits(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if (
                kind == "email"
                or kind == "ip" and max(map(int, match.group().split("."))) <= 255
                or kind == "card" and 16 <= len(digits) <= 19 and checksum_fits(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                found.append((kind, *match.span()))
    return found


#: Addresses and numbers are made up for the test.
TEXTS = [
    None, "", "no data 12 34", "a@b.c_d@e.f, a..b@x-y.co.uk. x@y @z.w", "1.2.3.4.5 300.1.1.1 0001.2.3.255 1.2.3",
    "𝔘ber € 4111 1111 1111 1111 4 and 4111-1111-1111-1111, 4111111111111111", "4111 1111 1111 1111 " * 2 + "x 41111111111111111111",
    "+49 (0)30 123-456 7, +1234567 +1 +12345678901234567", "a@b.cc " * 700, "9" * 5000, "+1 " * 900, "1." * 2000,
]


def test_plain_kinds_are_those_of_their_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    found = personal_data.find_personal_data(docs)
    for row in found.collect():
        got = [(s.kind, s.start, s.end) for s in row.spans if s.kind in PLAIN]
        assert got == plain_spans(row.text), row.text and row.text[:60]


def test_further_kinds_need_a_checksum_or_a_word_nearby(spark):
    texts = [
        ("iban", "IBAN DE89 3704 0044 0532 0130 00 BIC"), ("iban", "GB82WEST12345698765432"), (None, "DE88 3704 0044 0532 0130 00"),
        ("local_phone", "phone: 030 1234567"), (None, "part 030 1234567"), (None, "phone 1030 1234567"),
    ]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "wanted string, text string"))
    assert all([s.kind for s in row.spans] == [row.wanted] * bool(row.wanted) for row in found.collect())


def test_spans_replace_a_column_of_their_name(spark):
    docs = spark.createDataFrame([(None, "x@y.z", 5), (None, "x@y.z", 5)], "doc_id int, text string, spans int")
    got = personal_data.find_personal_data(docs)
    assert got.columns == ["doc_id", "text", "spans"]
    assert [row.spans[0].end for row in got.collect()] == [5, 5]


def test_personal_spans_of_documents(spark, odd):
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM '{odd}/documents.parquet'").fetchall())
    rows = queries.personal_spans(spark, odd).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        written = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[kind] for kind in PLAIN)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()


def applied(documents: list[tuple[str, bool]], letters: str) -> dict:
    """Per order and step, by applying the filters one after the other."""
    out, shapley = {}, Counter()
    for order in permutations(letters):
        left, gone = documents, []
        for step, letter in enumerate(order, 1):
            removed = [d for d in left if letter in d[0]]
            left = [d for d in left if letter not in d[0]]
            out["".join(order), step] = [
                len(left), len(removed), sum(letter in d[0] for d in gone), sum(d[0] == letter for d in documents),
                sum(d[1] for d in removed),
            ]
            gone += removed
            shapley[letter] += len(removed)
    return {(order, step): (*row, shapley[order[step - 1]]) for (order, step), row in out.items()}


def test_every_order_is_as_if_applied(spark):
    documents = [("", True), ("A", True), ("AB", False), ("AB", True), ("ABCD", False), ("C", False), ("BD", True), ("BD", True)]
    rows = [("x", *d) for d in documents] + [(None, *d) for d in documents[:3]] + [("clean", "", None)]
    docs = spark.createDataFrame(rows, "part string, fails string, good boolean")
    fails = {letter: F.col("fails").contains(letter) for letter in "ABCD"}
    got = filter_audit.audit_filters(docs, fails, F.col("part"), {"good_lost": F.col("good")}).collect()
    want = {"x": applied(documents, "ABCD"), "": applied(documents[:3], "ABCD"), "clean": applied([("", False)], "ABCD")}
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in got} == {(p, *k): v for p, rows in want.items() for k, v in rows.items()}


def test_copies_have_a_smaller_key(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (2, "b"), (5, None), (4, ""), (None, "a"), (None, "c")]
    got = filter_audit.copies_of_smaller(spark.createDataFrame(rows, "k int, t string"), "k", "t", "copy").collect()
    assert sorted((r.k or 0, r.t or "", r.copy) for r in got) == [
        (0, "a", True), (0, "c", False), (1, "a", False), (1, "a", False), (2, "b", False), (3, "a", True), (4, "", False), (5, "", True),
    ]


def test_filter_interactions_of_documents(spark, odd):
    docs = duckdb.sql(
        f"SELECT doc_id, coalesce(text, ''), coalesce(lang, ''), coalesce(quality = 1, false) FROM '{odd}/documents.parquet' "
        f"LEFT JOIN (SELECT doc_id, max(quality) AS quality FROM '{odd}/labels.parquet' GROUP BY 1) USING (doc_id)"
    ).fetchall()
    first: dict = {}
    for key, text, *_ in docs:
        first[text] = min(key, first.get(text, key))
    parts: dict = {}
    for key, text, lang, good in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text), "E": first[text] < key,
        }
        parts.setdefault(lang, []).append(("".join(f for f, fails in failing.items() if fails), good))
    want = {(lang, *k): v for lang, rows in parts.items() for k, v in applied(rows, "ABCDE").items()}
    got = queries.filter_interactions(spark, odd).drop("toxic_lost").collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in got} == want
