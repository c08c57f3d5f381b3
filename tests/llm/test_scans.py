"""Secrets and personal data; all credentials and addresses here are made up."""

from __future__ import annotations

import random
import re
import time

from dispensary.llm.personal_data import KINDS, personal_spans, redact
from dispensary.llm.secret_scan import secret_spans, secrets

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_entities_match_the_plain_patterns(spark, odd_docs, no_docs):
    texts = [
        "a@b.com_x@y.org 1.2.3.4.5.6.7.8 999.1.1.1 +1 (988) 555-2485", "é 4111 1111 1111 1111, 4111111111111112",
        "9" * 30, "x@@y.z a.@b.c.d. 😀 q@w.e 00012.1.1.0255 +123456789012345678", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.join(personal_spans(docs), "doc_id").collect():
        found = [
            (m.start(), order, m.end())
            for order, (kind, pattern) in enumerate(PLAIN.items())
            for m in re.finditer(pattern, row.text or "")
            if valid(kind, m[0])
        ]
        assert [tuple(s) for s in row.spans] == sorted(found)
    assert personal_spans(odd_docs).count() == odd_docs.count()
    assert personal_spans(no_docs).count() == 0


def test_words_that_give_an_entity_away(spark):
    texts = [f"note {i} from Zebulon zeb@mail.example about item {i}" for i in range(5)] + ["note about item from nobody"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {r.text[s.start : s.end] for r in docs.join(personal_spans(docs), "doc_id").collect() for s in r.spans if KINDS[s.kind] == "term"}
    assert terms == {"Zebulon"}


def disclosed(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.join(personal_spans(docs), "doc_id").orderBy("doc_id").collect()
    return [[r.text[s.start : s.end] for s in r.spans if KINDS[s.kind] == "term"] for r in rows]


def test_one_text_is_enough_where_chance_is_unlikely(spark):
    others = [f"note about item {'abcdefghijklmnopqrstuvwxyz'[i]} from nobody" for i in range(26)]
    assert disclosed(spark, ["note from Zebulon zeb@mail.example about item", *others]) == [["Zebulon"], *[[]] * 26]


def test_disclosing_words_are_found_everywhere(spark):
    others = [f"note about item {'abcdefghijklmnopqrstuvwxyz'[i]} from nobody" for i in range(26)]
    texts = [f"Zebulon <zeb@mail.example>, note about item {i} from nobody about item (Zebulon)" for i in "abc"]
    assert disclosed(spark, [*texts, "note from Zebulon.", *others])[:5] == [["Zebulon"] * 2] * 3 + [["Zebulon"], []]


def test_redaction(spark):
    spans = "array(struct(0 AS start, 4 AS kind, 3 AS end), struct(4 AS start, 0 AS kind, 11 AS end))"
    row = spark.sql(f"SELECT 'Zeb z@b.com said' AS text, {spans} AS spans")
    assert row.select(redact(row["text"], row["spans"])).first()[0] == " [email] said"


def test_constants_are_followed_to_sensitive_names():
    text = 'x = "f83Kd92kfA81"\ny = x + "Zq81jf02"\ndb_password = y\ncolour = "b83Kd92kfA81"\n'
    assert [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in secrets(text))] == ["f83Kd92kfA81", "Zq81jf02"]


def test_literals_of_any_make():
    found = lambda text: [text[int(a) : int(b)] for kind, a, b in (s.split(":") for s in secrets(text)) if kind == "literal"]
    assert found('x = "QwErTyUiOpAsDf"\ndb_password = x\n') == ["QwErTyUiOpAsDf"]
    assert found(r'db_secret = "a\"7Kd92kfA81"') == [r'a\"7Kd92kfA81']
    assert found('passphrase = "violet anchor sleeping under marble"') == ["violet anchor sleeping under marble"]
    assert found("first=auth_key=c83Kd92kfA8x==") == ["c83Kd92kfA8x=="]
    assert found("password = getPassword(user)\ntoken: changeme123") == []


def test_time_grows_with_the_length_of_a_text():
    for piece in ("password=x+", "token = a + ", 'key="\\', "secret:'", "a=b=", "x=\\'"):
        start = time.process_time()
        secrets(piece * (1_000_000 // len(piece)))
        assert time.process_time() - start < 20


def test_base_spans_equal_the_plain_patterns_on_random_texts():
    plain = {
        "assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[tT][oO][kK][eE][nN])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    draw = random.Random(1)
    parts = ["password", "Token", "=", ":", " ", '"', "abc123", "AKIA", "ABCDEFGH12", "0f" * 7, "é", "\n", "+", "x"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=12))
        expected = sorted(
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern) in enumerate(plain.items())
            for m in re.finditer(pattern, text)
            if len(m[m.lastindex or 0]) >= least[kind]
        )
        assert [s for s in secrets(text) if not s.startswith("literal")] == [s for *_, s in expected]


def test_base_patterns_and_odd_rows(odd_docs, no_docs):
    assert secrets("PassWord='abc123' token=abc ſecret=abcdef1") == ["assign:0:16"]
    assert secrets("AKIA" + "A" * 15 + " AKIA" + "B" * 16) == ["access:20:40"]
    assert secrets("0" * 23 + " " + "a" * 24) == ["hex:24:48"]
    assert secret_spans(odd_docs).count() == odd_docs.count()
    assert secret_spans(no_docs).count() == 0
