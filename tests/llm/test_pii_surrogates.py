"""Surrogates for personal data. All names, numbers and addresses are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from claimlake.llm.pii_surrogates import ANY, GIVEN_NAMES, PATTERNS, replace_entities

TEXTS = [
    "Mr Smith met Mrs Smith and Mr. Smith. Later Smith left with Anna Brown; Brown and Anna stayed, as did Smithson.",
    "Dr Jones wrote to josé@example.com and müller@example.com, not to JOSÉ@example.com.",
    "Call (212) 555-0147 or 212-555-0147, or 020 7946 0958; +44 20 7946 0958.",
    "Иван Петров и г-н Сидоров: Г-жа Петрова, Петров.",
    "Nothing here: 12 apples, Anna, a key idea and 3.14.",
    "host 192.168.10.7 password: hunter2hunter2 card 4111 1111 1111 1111",
    None,
    "",
    "Anna Brown " + "word " * 60000 + "Brown",
]


def replaced(spark, texts):
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _found string, pattern long")
    found = replace_entities(docs)
    assert found.columns == [*docs.columns, "n_entities"]
    got = {r.doc_id: r for r in found.collect()}
    assert all((r._found, r.pattern) == ("kept", i) for i, r in got.items())
    return [got[i] for i in range(len(texts))]


def test_entities_are_replaced_alike_however_they_are_written(spark):
    got = [r.text for r in replaced(spark, TEXTS)]
    smith = re.match(r"Mr (\S+) met Mrs (\S+) and Mr\. (\S+)\. Later (\S+) left with (\S+) (\S+); (\S+) and (\S+) stayed, as did Smithson\.$", got[0])
    assert len(set(smith.group(1, 2, 3, 4))) == 1 and smith[1] != "Smith"
    assert (smith[7], smith[8]) == (smith[6], smith[5]) and smith[6] != "Brown"
    assert smith[5] != "Anna" and smith[5] in GIVEN_NAMES[1].split()
    assert "Jones" not in got[1] and not re.search("jos|müller|mü", got[1], re.I)
    one, two, three = re.search(r"to (\S+) and (\S+), not to (\S+)\.$", got[1]).groups()
    assert one == three.lower() != two
    first, second, third, fourth = re.match(r"Call (.*) or (.*), or (.*); (.*)\.$", got[2]).groups()
    digits = lambda s: re.sub(r"\D", "", s)
    assert digits(first) == digits(second) != "2125550147" and re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", first)
    assert digits(third) != "02079460958" and digits(fourth) != "442079460958"
    assert "Петров" not in got[3] and re.match(r"[А-Я]\w+ [А-Я]\w+ и ", got[3])
    assert got[3].split()[0] in GIVEN_NAMES[2].split()
    assert got[4] == TEXTS[4] and got[6] is None and got[7] == ""
    assert not re.search("192.168.10.7|hunter2|4111", got[5]) and "password: " in got[5]
    assert got[8].split()[-1] == got[8].split()[1] != "Brown" and got[8].count("word") == 60000


def test_different_entities_stay_different(spark):
    names = [f"Mr {a}{b}{c}" for a in "BCDFG" for b in "aeiou" for c in ("ker", "ler", "nan", "tos")]
    phones = [f"212-555-{i:04d}" for i in range(300)]
    given = [f"{name} Baker" for name in GIVEN_NAMES[0].split()]
    for entities in (names, phones, given):
        got = [r.text for r in replaced(spark, entities)]
        assert len(set(got)) == len(entities) and not set(got) & set(entities) - set(phones)


def test_entities_are_found_wherever_they_begin(spark):
    whole = ["192.168.10.7", "+44 20 7946 0958", "212-555-0147", "123-45-6789", "4111 1111 1111 1111", "DE12 3456 7890 1234",
             "api_key=abcdefgh12", "ab12" * 8, "Mr Smith", "Г-жа Петрова", "Anna Brown", "jo@example.com"]
    before = ["", " ", "a", "Z", "é", "т", "7", "+", "(", ".", "-", "_", "\n", "the "]
    texts = [b + entity + after for b in before for entity in whole for after in ("", "x", " then")]
    draw = random.Random(5)
    texts += ["".join(draw.choice(before + whole) for _ in range(8)) for _ in range(400)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (ANY, "|".join(PATTERNS.values()))]
    assert [r for r in rows.select("text", *found).collect() if r[1] != r[2]] == []


def test_one_sign_of_an_entity_is_enough(spark):
    texts = ["Ask Mr. Smith", "Ask Anna Brown", "Г-жа Петрова", "my Secret=abcdefgh", "PASSWORD: abcdefgh", "Api-Key=abcdefgh", "jo@example.com"]
    assert not {r.text for r in replaced(spark, texts)} & set(texts)
    plain = ["Anna", "mr Smith", "anna Brown", "no sign of any", "Mr smith"]
    assert [r.text for r in replaced(spark, plain)] == plain
