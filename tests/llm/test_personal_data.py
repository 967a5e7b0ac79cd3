"""Personal data against the patterns as regular expressions. All addresses and numbers are made up for the test."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from bronzeline.llm.personal_data import KINDS, SkipChain, find_spans, fit_field, pattern_spans, passes_luhn, personal_data, redact, redact_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    total = 0
    for place, d in enumerate(reversed(digits)):
        d = int(d) * (1 + place % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _expected(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), m.end(), KINDS.index(kind)))
    return sorted(found, key=lambda s: (s[0], s[2]))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from([
    "a", "B.", "@", "@x.org", "x-1", ".", "..", " ", "-", "+", "(", ")", "0", "7", "255", "256.", "1.2.3.4", "0007.1.1.1",
    "4111 1111 1111 1111", "411111111111", "+49 (30) 901820", "é", "\n", "٣", "%",
]), max_size=14).map("".join))
def test_patterns_find_what_the_expressions_find(text):
    assert pattern_spans(text) == _expected(text)


def test_check_digits():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_long_runs_take_time_in_proportion():
    for run in ("1" * 300_000, "a" * 300_000, "a@" * 150_000, "+1(" * 100_000, "1.1." * 80_000, "a@b" * 100_000):
        pattern_spans(run)


def test_a_repeated_number_is_found_without_its_plus_sign():
    texts = [
        f"Call Ann at +49 30 555{i:05d} or write to ann{i}@mail.example. Again: call +4930555{i:05d} now. In {i + 1900} we sold {i} ships."
        for i in range(300)
    ]
    model = SkipChain(texts)
    text = "Reach the office under +4930123456789 today. The old sign says 4930123456789 still, built in 1987."
    base, spans = find_spans(text, model)
    assert [text[a:b] for a, b, _ in base] == ["+4930123456789"]
    assert set(base) <= set(spans) and "4930123456789" in {text[a:b] for a, b, k in spans if KINDS[k] == "phone"}
    assert "1987" not in {text[a:b] for a, b, _ in spans}


def _phone_texts() -> list[str]:
    """Made-up texts to learn from: phone numbers, addresses, cards and harmless numbers."""
    return [
        f"call Ann at +1 (286) 555-{i:04d} or write to ann{i}@mail.example then pay with 4111 1111 1111 1111 "
        f"and in {i + 1500} we sold {i} ships so call +1 (286) 555-{i:04d} or ann{i}@mail.example again in {i + 1500}"
        for i in range(300)
    ]


def test_numbers_are_linked_across_notations_and_typing_errors():
    model = SkipChain(_phone_texts())
    for known, again in {
        "+1 (286) 555-5136": ["286-555-5136", "12865555136", "(286) 555-5136", "286 555 5136", "(286) 555-5163"],
        "4111 1111 1111 1111": ["4111 1111 1171 1111", "4111-1111-1111-1112"],
        "bo.lee@mail.example": ["bo.lee@mial.example", "bo.lee@mailexample"],
    }.items():
        for other in again:
            text = f"the office has {known} today but the old sign says {other} still"
            assert {text[a:b] for a, b, _ in find_spans(text, model)[1]} == {known, other}


def test_data_in_forms_that_the_patterns_miss_is_found_alone():
    text = "the office has (286) 555-5136 since 1987 and sold 40 ships"
    base, spans = find_spans(text, SkipChain(_phone_texts()))
    assert not base and [(text[a:b], KINDS[k]) for a, b, k in spans] == [("(286) 555-5136", "phone")]


def test_redaction_covers_overlaps():
    assert redact("ab1234cd", [(2, 4, 1), (3, 6, 2)]) == "ab<IP>cd"


def test_odd_rows(spark, odd_rows, no_rows):
    got = personal_data(odd_rows)
    assert got.count() == odd_rows.count() and got.where("spans = '' and n_email + n_ip + n_card + n_phone = 0").count() == got.count()
    assert personal_data(no_rows).count() == redact_documents(no_rows).count() == 0
    more = odd_rows.limit(1).selectExpr("doc_id", "'Mail bo@x.example, host 10.0.0.7' as text", *odd_rows.columns[2:])
    clean = redact_documents(odd_rows.union(more))
    assert clean.columns == odd_rows.columns
    assert clean.where("text = 'Mail <EMAIL>, host <IP>'").count() == 1
    assert clean.exceptAll(odd_rows).count() == 1


def test_the_order_of_rows_does_not_decide_what_is_learned(spark, monkeypatch):
    """More texts hold digits than the sample takes; the numbers are made up for the test."""
    learned = []
    monkeypatch.setattr("bronzeline.llm.personal_data.SkipChain", lambda texts: learned.append(texts))
    rows = [(i, f"call {i * 7919}") for i in range(100)]
    for given in (rows, rows[::-1]):
        fit_field(spark.createDataFrame(given, "doc_id long, text string").repartition(3), texts=100)
    assert len(learned[0]) == 20 and learned[0] == learned[1]
