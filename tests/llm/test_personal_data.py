import hashlib
import re

import pytest

from encore.llm.personal_data import KINDS, document_personal_data, find_personal_data, redact, spans_text

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
            }[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


# All identifiers below are made up for the test.
TEXTS = [
    None, "", "no data", "a@b.cd_e@f.gh, x@y", "..a@b-c.d..e@f.g", "é😀 jo@ex.org 😀 10.0.0.255 1.2.3.4.5.6.7.8 256.1.1.1 1.2.3",
    "card 4111 1111-1111 1111 and 4111111111111112, 4111-1111-1111-1111-5", "call +1 (980) 555-6268. or +12 or +4420 7946 0958-", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8",
    "x" * 60_000 + " a@b.c " + "1 " * 9_000 + "0" * 30_000, "0.0.0.0" * 40, "1..2 +1+2 +12345678+12345678 a@@b.c @x.y",
]


def test_seed_spans_match_plain_search(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(rows).select("doc_id", spans_text("seeds").alias("spans")).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(TEXTS)}


def test_reliable_contexts_reveal_identifiers_in_other_formats(spark):
    texts = [f"dial +1 980 555 01{i:02d} today, the number 12345{i}" for i in range(10)]
    texts += ["please dial 980-555-0199 now", "the number 980-555-0177", "mailto jo [at] example.org"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kind int")
    got = {r.doc_id: r.spans for r in find_personal_data(rows).select("doc_id", spans_text("spans").alias("spans")).collect()}
    assert got[10] == "phone:12:24" and got[11] == got[12] == "" and got[0] == "phone:5:20"
    masked = {r.doc_id: r.text for r in redact(rows).collect()}
    assert masked[10] == "please dial <PHONE> now" and masked[0].startswith("dial <PHONE> today") and masked[12] == texts[12]


def test_many_unseen_identifiers_do_not_hide_one_another(spark):
    # Made up for the test: as many local numbers as usual ones after one word, and numbers that fail a card's check after another.
    texts = [f"dial +1 980 555 01{i:02d} today" for i in range(10)] + [f"dial 980-555-02{i:02d} now" for i in range(10)]
    texts += [f"code +1 980 555 03{i:02d} today" for i in range(10)] + [f"code 41111111111111{i}2 now" for i in (10, 12, 13, 14)]
    texts += [f"reach +1 980 555 04{i:02d} today" for i in range(10)] + [f"reach jo{i} [at] example.org" for i in range(10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(rows).select("doc_id", spans_text("spans").alias("spans")).collect()}
    assert [got[i] for i in range(10, 20)] == ["phone:5:17"] * 10
    assert [got[i] for i in (*range(30, 34), *range(44, 54))] == [""] * 14


def test_the_word_before_may_be_long_or_far(spark):
    # Made up for the test: a word of over 60 characters, and over 60 blanks after a word.
    word, blanks = "reach" * 13, "\t " * 35
    texts = [f"{word} +1 980 555 01{i:02d}" for i in range(5)] + [f"dial{blanks}+1 980 555 02{i:02d}" for i in range(5)]
    texts += [f"{word} 980-555-0300", "dial\n980-555-0301", "other 980-555-0302"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(rows).select("doc_id", spans_text("spans").alias("spans")).collect()}
    assert [got[i] for i in (10, 11, 12)] == ["phone:66:78", "phone:5:17", ""]


def test_redaction_keeps_other_columns_and_odd_rows(spark):
    rows = [(1, None, 0, "a"), (2, "x@y.zz", 6, None), (2, "x@y.zz", 6, None), (3, "ok", 2, "+1 23")]
    got = redact(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, None, None, "a"), (2, "<EMAIL>", 7, None), (2, "<EMAIL>", 7, None), (3, "ok", 2, "+1 23")], key=str)
    assert redact(got.limit(0)).count() == 0


def test_counts_per_kind_are_those_of_the_usual_formats(spark, tmp_path):
    # Made up for the test: several identifiers of several kinds in one text, and a local number that its context reveals.
    texts = [f"dial +1 980 555 01{i:02d} or jo@ex.org, ann@ex.org, 10.0.0.{i}, 4111 1111 1111 1111" for i in range(5)]
    texts += ["dial 980-555-0199", "mail ann@ex.org", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    counts = {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in got.items()}
    assert counts == {**dict.fromkeys(range(5), (2, 1, 1, 1)), 5: (0, 0, 0, 0), 6: (1, 0, 0, 0), 7: (0, 0, 0, 0)}
    assert got[5].spans == "phone:5:17"


def test_all_documents_against_plain_search(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    got = document_personal_data(spark, sf).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [expected.count(f"{kind}:") for kind in KINDS]
        assert set(filter(None, expected.split(","))) <= set(r.spans.split(","))
