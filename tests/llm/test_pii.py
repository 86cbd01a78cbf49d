"""Personal data spans against the plain patterns. All data is made up for the test."""

import re

from fleet_signals.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(d):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 13 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


TEXTS = [
    None, "", "nothing here", "é😀 a@b.co, x@y, %d@e.f@g.hh a@b.c%d@e.f.", "a.b@c..d a@b.c-@d.e", "1.2.3.4 0001.255.0.09 256.1.1.1 1.2.3.4.5.6.7.8 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 5", "call +49 (30) 901820-11 or +1 2 or +1 202 555 0143.", "+4111111111111111 4111111111111111",
    "9" * 5000 + " " + "1-" * 4000 + "1" + " a." * 3000 + "a" * 20000, "+1" + " " * 5000 + "x", "phone: (030) 1234 5678 now", "mail jo.doe [at] example [dot] org please",
    "on 2020 1234 5678abc", "card 4111 1111 1111 1113", "000-000-0000"]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")


def test_base_spans_follow_the_plain_patterns(spark):
    for r in pii.find_pii(docs(spark)).collect():
        want = plain(TEXTS[r.doc_id] or "")
        assert [tuple(m) for m in r.base] == want, TEXTS[r.doc_id][:80]
        assert set(want) <= {tuple(m) for m in r.spans}


def test_many_numbers_in_one_text(spark):
    numbers = "17, 4 5, 030 1234 5678, 10.0.0.7 a@b.org +49 30 901820, 4111 1111 1111 1111 x, "
    text = numbers * 12_000
    row = pii.find_pii(docs(spark, [text])).first()
    base = [tuple(m) for m in row.base]
    assert base == plain(text) and len(base) == 48_000
    assert set(base) <= {tuple(m) for m in row.spans}


def test_candidates_depend_on_their_surroundings(spark):
    texts = TEXTS + [f"mail a{k}@example.org or call +49 30 90182{k:03}" for k in range(200)] + [f"id=20{k:02} 1234 5678 x" for k in range(60)]
    found = {r.doc_id: {m.kind for m in r.spans} for r in pii.find_pii(docs(spark, texts)).collect()}
    assert found[11] == {"phone"} and found[12] == {"email"}
    assert not any(found[k] for k in range(len(texts) - 60, len(texts)))


def test_redaction(spark):
    clean = {r.doc_id: r.text for r in pii.redact(docs(spark)).collect()}
    assert clean[0] is None and clean[1] == "" and clean[2] == TEXTS[2]
    assert clean[7] == "call [PHONE] or +1 2 or [PHONE]."
    assert clean[3].startswith("é😀 [EMAIL], x@y, [EMAIL]")
    assert pii.redact(docs(spark).where("false")).count() == 0
