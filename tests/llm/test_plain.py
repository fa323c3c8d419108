"""The parts of the operators that need no session, against plain versions on small made-up input."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from fxlake.llm import ngram_join, packing, personal_data, toxicity, web_archive, words
from fxlake.llm.tokens import Encoder

ODD_TEXTS = ["", " ", "a  b", "a.", "x., y", "ab. cd, e", "\n\nx\n", "it's 's", "1. 2,", "ΟΔΟΣ. Σ,", "日本。 語, ", "a\x00b\tc",
             "<|endoftext|>. b", "a b 　c"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_parts_give_the_ids_of_the_whole_text(tokenizer, name):
    encoder = Encoder(tokenizer(name))
    for text in ODD_TEXTS + ODD_TEXTS:
        assert encoder.encode(text) == encoder._ids([text])[0]
    assert encoder.encode(None) == b""


def fewest(lengths, capacity):
    """The fewest sequences, by trying every placement."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i]:
                place(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_belong_to_a_best_packing():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.choice([10, 13, 20])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 8))), reverse=True)
        left = Counter(lengths)
        fixed = packing.fix_dominant(left, capacity)
        assert sum(m for _, m in fixed) + fewest(sorted(left.elements(), reverse=True), capacity) == fewest(lengths, capacity)
        filled = Counter()
        for content, times in packing.plan(Counter(lengths), capacity):
            assert sum(content) <= capacity and times > 0
            filled.update({n: k * times for n, k in Counter(content).items()})
        assert filled == Counter(lengths)


def test_only_long_documents_are_cut():
    assert packing.cut(5, 5) == [(0, 5)]
    assert packing.cut(12, 5) == [(0, 2), (2, 5), (7, 5)]


def test_patterns_equal_plain_searches():
    """Made-up contact data among signs that nearly form it."""
    rng = random.Random(3)
    bits = ["a.b@c.de", "@", "x@y", "x@y@z.w", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "+1 (212) 555-0143",
            "+1", " ", "-", "7", "é", "."]
    wanted = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
              "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    fits = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
            "card": lambda s: 12 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and personal_data.luhn(d),
            "phone": lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15}
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 7)))
        plain = [(k, *m.span()) for k, p in wanted.items() for m in re.finditer(p, text) if fits[k](m[0])]
        assert personal_data.pattern_spans(text) == personal_data.in_order(plain), text


def test_field_finds_spelled_out_data_and_leaves_numbers_alone():
    """Made-up sentences that are not among the training examples."""
    field = personal_data.Field(personal_data.parse_examples(personal_data.EXAMPLES))
    found = lambda text: [(k, text[a:b]) for k, a, b in personal_data.likely_spans(text, field, [])]
    assert found("Reach me at (303) 555-0127 tonight.") == [("phone", "(303) 555-0127")]
    assert found("Licensed under version 2.0 since 1999, with 300 parts.") == []
    for address in ("jane (at) example.org", "jane at example.org", "ann.lee [at] mail.example.com", "jane @ example.org"):
        assert found(f"Please write to {address} about the keys.") == [("email", address)]
    assert found("Please look at example.org about the keys.") == []
    assert personal_data.redact("ab cd", [("ip", 0, 2), ("card", 1, 3)]) == "[ip]cd"


def test_automaton_accepts_what_is_one_edit_away():
    """Made-up words; every string over three letters up to length 6."""
    entries = [toxicity.Entry("abcab", False, 5.0, 2.0), toxicity.Entry("cca", True, 3.0, 0.0)]
    automaton = toxicity.Automaton(entries)

    def near(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        return any(a[:i] + c + a[i + d:] == b for i in range(len(a) + 1) for d in (0, 1) for c in ("", *"abc"))

    for n in range(1, 7):
        for word in map("".join, itertools.product("abc", repeat=n)):
            expected = 5.0 if word == "abcab" else max(3.0 * word.startswith("cca"), 2.0 * near("abcab", word))
            assert automaton.weight(word) == expected, word


def test_quoted_words_count_less():
    automaton = toxicity.Automaton([toxicity.Entry("wurble", False, 6.0, 0.0)])
    assert toxicity.score("you wurble", automaton) > 0.7 > toxicity.score('he called it "wurble" once', automaton)
    assert toxicity.score(None, automaton) == toxicity.score("", automaton) < 0.5


def test_block_verification_equals_set_arithmetic():
    rng = random.Random(2)
    sets = [np.unique(np.array(rng.sample(range(30), rng.randint(5, 25)), "u8")) for _ in range(40)]
    sets += sets[:5]
    copies = np.array([rng.randint(1, 3) for _ in sets], "f8")
    nodes = np.arange(len(sets)) * 3
    links, root = ngram_join.verify(nodes, copies, np.zeros(len(sets), int), sets, 0.6)
    for i, a in enumerate(map(set, sets)):
        linked = [j for j, b in enumerate(map(set, sets)) if i != j and len(a & b) >= 0.6 * len(a | b)]
        assert links[i] == sum(copies[j] for j in linked)
        assert all(root[j] == root[i] for j in linked)


def test_band_choice_keeps_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.99)
    assert bands * rows <= 300 and 1 - (1 - 0.8**rows) ** bands >= 0.99
    assert len(words.codes(None)) == 0


def test_archive_records_have_the_headers_that_the_format_requires():
    data = web_archive.record_bytes(4, "http://a/b c", b"<p>", 3, "00", None, "2024-01-02T03:04:05Z")
    record = web_archive.parse_record(data)
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(record["headers"])
    assert record["headers"]["WARC-Date"] == "2024-01-02T03:04:05Z" and record["payload"] == b"<p>"
